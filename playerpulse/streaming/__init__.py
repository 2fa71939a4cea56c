"""Structured Streaming versions of the rollups, the profile, team totals and the chat graph.

Each job reads its logs as file streams (a folder of Parquet files per log, consumed a few
files per micro-batch), keeps progress and aggregation state in a checkpoint folder, and
writes every micro-batch into a ``TableStore`` under the batch's number. A batch replayed
after a stop finds its output already committed and adds nothing, so results are exactly
once.
"""
