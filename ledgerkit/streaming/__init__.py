"""Structured Streaming jobs: marts and monitors kept current as rows arrive.

Each job reads its input as a file stream, keeps its progress and state in
a checkpoint folder (so a restart neither loses nor repeats input), and
writes every micro-batch so that a replay changes nothing: its rows are stored
under its batch id and overwrite themselves, or a mart remembers the last
batch merged into it.
"""
