"""DataFrame operators: the partner and requestor summaries and the skew-safe transforms shared by all analyses."""
