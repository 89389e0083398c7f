"""DuckDB reference SQL for the final result of the streaming job in ``deliveries``."""

from starcast.plans.deliveries_sql import CLASSIFIED_LINES

STREAM_INGEST_DELIVERIES = f"""
SELECT folder, file_name, outcome, count(*) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM ({CLASSIFIED_LINES}) WHERE NOT is_csv
GROUP BY folder, file_name, outcome"""
