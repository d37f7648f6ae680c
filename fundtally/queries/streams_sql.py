"""DuckDB SQL that computes the final results of the streaming queries."""

from fundtally.queries.inputs_sql import FEED, MATCHED, PARENTS_DONE, TOTALS
from fundtally.queries.loading_sql import LOADED
from fundtally.queries.maintenance_sql import EDITED

STREAM_LOAD_REPORTS = f"""
WITH {LOADED}
SELECT file_path, fund, datetime, count(*) AS positions, count(sedol) AS with_sedol,
    count(isin) AS with_isin, coalesce(sum(market_value), 0) AS market_value
FROM loaded GROUP BY ALL
"""

STREAM_TOP_FUNDS = f"""
WITH {TOTALS} SELECT datetime, place, fund, total_pl FROM totals WHERE place <= 3
"""

STREAM_POSITION_EDITS = f"WITH RECURSIVE {EDITED} SELECT * FROM edited"

STREAM_MONTH_END_PRICES = f"WITH {FEED} SELECT * FROM month_ends"

STREAM_PRICE_BREAKS = f"""
WITH {MATCHED}
SELECT position_id, fund, instrument_id, ref_date, ref_price, price_diff
FROM matched WHERE price <> ref_price
"""

STREAM_FEED_ARRIVALS = f"""
WITH {FEED}, arrivals AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(received_at))::DATE AS received_date,
        CASE WHEN instrument_id IS NOT NULL THEN received_date - ref_date END AS delay
    FROM feed
)
SELECT security_type, received_date, count(*) AS row_count, count(*) - count(delay) AS unusable,
    count(*) FILTER (delay > 3) AS late, max(delay)::INT AS max_delay_days
FROM arrivals GROUP BY ALL
"""

STREAM_STEP_RELEASE = f"""
WITH {PARENTS_DONE}
SELECT unit_nbr, step_seq_id, count(*) AS parents, max(done_at) AS released_at
FROM parents_done GROUP BY ALL HAVING bool_and(done_at IS NOT NULL)
"""
