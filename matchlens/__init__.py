"""Match analytics on Spark.

Refines player-per-match records into bronze, silver and gold tables, replays
matches in time order to build point-in-time team features (Elo, form, rest,
head-to-head), trains and evaluates win/draw/loss models, and scores whole
tables of fixture requests so that the order of the two teams does not matter.
Every step is a DataFrame-to-DataFrame function; jobs that read and write
tables live in ``matchlens.plans``.
"""

__version__ = "0.1.0"
