"""Readers of the load tables and the topic, and the sinks the jobs write to."""
