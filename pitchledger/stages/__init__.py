"""Stages that write output: extract, tiers, load and export. They take DataFrames and paths."""
