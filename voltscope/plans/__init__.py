"""Runnable jobs: each takes (spark, folder of stored tables) and returns a DataFrame."""
