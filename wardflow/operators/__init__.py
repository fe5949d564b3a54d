"""DataFrame-in, DataFrame-out operators of cohort screening."""
