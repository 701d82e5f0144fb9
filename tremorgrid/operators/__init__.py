"""Generic DataFrame operators not built into Spark: spatial joins, graphs and ordered scans."""
