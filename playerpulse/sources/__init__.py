"""Inputs and outputs: declared schemas, table loading, CSV readers and the table store."""
