"""Readers for the pitch log, the team dimension and raw tracker export files."""
