"""Pipeline health monitoring: consumer lag, worker load, event volume and latency."""
