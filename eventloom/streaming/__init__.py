"""Structured Streaming jobs that keep warehouse tables up to date.

The jobs use no watermarks, because late events must always be counted. Starting a job returns the
running query. By default it processes all available data and stops; with `every` it keeps running
at that trigger interval. In both modes it resumes from its checkpoint in the warehouse.
"""
