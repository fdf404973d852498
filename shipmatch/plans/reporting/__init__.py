"""Reports for shop operators: backlog, throughput and samples for manual review."""
