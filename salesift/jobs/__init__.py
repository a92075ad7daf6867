"""Batch jobs that execute plans and publish the results to a store atomically."""
