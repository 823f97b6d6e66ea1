"""Whole jobs over a dataset folder: lazy query plans, staged chains and restartable searches."""
