"""playerpulse: player-engagement analytics for a mobile team game, on Spark.

The package turns raw game telemetry (registrations, sessions, teams, purchase, game and
advertisement click logs, team chat logs and a country gazetteer) into per-player profiles,
descriptive statistics, a cleaned modelling set, a naive Bayes hit-rate classifier, k-means
player segments, team rankings and a team chat graph. Every step is a Spark DataFrame plan.

Layout:
    sources/    declared input schemas, table loading, CSV readers and the table store
    functions/  column expressions (age, hit rate, id parsing, distances)
    operators/  reusable frame-to-frame building blocks (rollups, quantiles, statistics,
                encoding, splitting, naive Bayes, k-means, chat graph)
    plans/      the study's jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming/  Structured Streaming versions of the rollups, profile and chat graph merge
"""

__version__ = "0.1.0"
