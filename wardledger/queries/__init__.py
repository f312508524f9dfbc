"""Predefined queries. Each takes a SparkSession and a raw data directory, and returns a DataFrame.

Each query runs end to end from the raw tables, selecting only the columns it needs. To run many
reports on the same data, publish the master table once with ``jobs.cleaning`` and pass it to the
functions in ``plans``.

A query's scratch tables persist until the application ends. In a long-running session, call the
query and consume its result inside ``with wardledger.sources.scratch.releasing_scratch():``.
"""
