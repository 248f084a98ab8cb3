"""Zone analytics over building footprints and the request streams that query them.

Buildings are assigned to latitude/longitude zones and summarised (counts, area
statistics, densities, comparisons, confidence histograms); tables and streams
of zone requests are answered with result reuse, retries and dead letters; and
the attempt, counter and metric logs of the answering service are reduced to
run reports and per-minute metrics.  Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
