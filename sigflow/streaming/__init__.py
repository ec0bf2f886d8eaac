"""Restartable streaming jobs: each keeps its position and state in its own checkpoint folder."""
