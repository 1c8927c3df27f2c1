"""tictrail: gameplay telemetry and player-survey analytics on Spark.

The library turns a raw feed of per-tic player positions into a validated
model of players, maps and sessions, merges Likert questionnaire answers into
it, and reports durations, paths, speeds, spatial hotspots and survey scores.
Every operator is a plain function from DataFrames to DataFrames, so Catalyst
plans the whole chain and nothing is collected to the driver.
"""

__version__ = "0.1.0"
