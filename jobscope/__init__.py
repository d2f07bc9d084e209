"""jobscope: composite-index analytics on Spark.

Builds a job quality index and an AI-exposure risk index for occupations from
public labour-market tables (survey ratings, wages, job zones, title
crosswalks, projections, age workbooks, exposure scores), and publishes ranked,
segmented and cumulative reports. Every step is a Spark DataFrame job.
"""

__all__ = ["config", "functions", "operators", "sources", "plans", "streaming"]
