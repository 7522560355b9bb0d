"""Scraped table types, as they appear in file names."""

FIXTURES = "scores_fixtures"
PLAYER_STATS = "standard_stats"
GENERIC = "generic"
KINDS = (FIXTURES, PLAYER_STATS, GENERIC)

# Folder name or file name prefix for tables that combine all teams.
ALL_TEAMS = "all_teams"
