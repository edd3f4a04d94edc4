"""Query plans: each function turns landed tables into one report or table."""
