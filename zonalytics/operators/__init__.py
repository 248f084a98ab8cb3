"""DataFrame-to-DataFrame operators: zone membership, zone queries, request
answering, result reuse, attempt outcomes, counters and window metrics."""
