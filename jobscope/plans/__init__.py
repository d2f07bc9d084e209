"""The occupation scoring pipeline: source preparation, index construction, reports and jobs."""
