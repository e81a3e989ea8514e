"""End-to-end jobs. Each takes a session and the folder holding the tables.

A job reads the raw tables it needs, builds one lazy plan from the operators
and returns it as a DataFrame; jobs that store outputs write them first and
return what they stored. Each job module also holds, as constants, the same
computation written as SQL over the raw tables, which the tests run in DuckDB
to check the Spark plan.
"""
