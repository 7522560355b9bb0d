"""DuckDB SQL equivalent of the source file listing job."""

SCAN_TEAM_TREE = """
SELECT file_id, league, season, folder, file_name,
       CASE WHEN contains(lower(file_name), 'scores_fixtures') THEN 'scores_fixtures'
            WHEN contains(lower(file_name), 'standard_stats') THEN 'standard_stats'
            ELSE 'generic' END AS kind,
       lower(folder) IS NOT DISTINCT FROM 'all_teams'
           OR starts_with(lower(file_name), 'all_teams') AS combined,
       replace(folder, '_', ' ') AS folder_team, strlen(csv_text) AS size_bytes
FROM team_files
WHERE ends_with(file_name, '.csv') AND coalesce(folder, '') NOT IN ('BRONZE', 'SILVER', 'GOLD')
"""
