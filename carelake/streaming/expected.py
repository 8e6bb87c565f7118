"""DuckDB SQL stating the final results of the streaming queries."""

from carelake.functions.parsing import PLAIN_NUMBER_PATTERN
from carelake.plans.duckdb_text import row_hash
from carelake.sources.raw import EVENT_COLUMNS

STREAM_EVENT_FIRST_SEEN = f"""
SELECT primaryid, _loaded_at, _source_file, h AS _row_hash
FROM (SELECT *, {row_hash(EVENT_COLUMNS, 'None')} AS h FROM event_rows)
QUALIFY row_number() OVER (PARTITION BY primaryid
  ORDER BY _loaded_at ASC NULLS LAST, h, _source_file) = 1
"""

STREAM_PAYMENT_LOAD_COUNTS = f"""
SELECT _source_file, count(*) AS rows, count(p) AS parsed_rows,
  CAST(round(sum(p), 2) AS DECIMAL(38,2)) AS total_usd, max(_loaded_at) AS last_loaded_at
FROM (SELECT *, CASE WHEN regexp_matches(total_amount_of_payment_usdollars, '{PLAIN_NUMBER_PATTERN}')
  THEN TRY_CAST(total_amount_of_payment_usdollars AS DECIMAL(28,6)) END AS p FROM payment_rows)
GROUP BY _source_file
"""
