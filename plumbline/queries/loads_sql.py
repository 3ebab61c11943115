"""DuckDB SQL reference implementations of the load and merge reports."""

from plumbline.queries.portfolios_sql import REBALANCE_ACTIONS
from plumbline.queries.shared_sql import LOCAL_FEED, POSITIONS, PRICES, explode_list_sql


def _split_lines_sql(text_expr: str) -> str:
    return rf"string_split_regex(regexp_replace({text_expr}, '^' || chr(65279), ''), '\r?\n')"


def _fields(line_expr: str) -> str:
    raw_fields = (
        f"""regexp_extract_all(',' || {line_expr}, ',( *"(?:[^"]|"")*" *|[^,]*)', 1)"""
    )
    unquoted_field = (
        """if(trim(f, ' ') LIKE '"%"', replace(trim(f, ' ')[2:-2], '""', '"'), f)"""
    )
    return f"[nullif(trim({unquoted_field}, ' '), '') FOR f IN {raw_fields}]"


def _parse_decimal_sql(text_expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    cast_expr = f"TRY_CAST({text_expr} AS DOUBLE)"
    return f"if(regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_FILE_LINES = rf"""
    files AS (
        SELECT DISTINCT file_id, received_at, {_split_lines_sql("csv_text")} AS lines FROM return_files),
    headers AS (
        SELECT *, {_fields("lines[1]")} AS names, list_position(names, 'AS_OF_DATE') AS d,
               list_position(names, 'BENCHMARK_ID') AS b,
               coalesce(list_position(names, 'DAILY_RETURN'), list_position(names, 'RETURN')) AS r
        FROM files),
    file_lines AS (
        SELECT file_id, received_at, ord AS line_no, {_fields("entry")} AS fields,
               CASE WHEN regexp_full_match(fields[d], '\d{{4}}-\d\d-\d\d')
                    THEN TRY_CAST(fields[d] AS DATE) END AS day,
               fields[b] AS id, {_parse_decimal_sql("fields[r]")} AS value,
               CASE WHEN d IS NULL OR b IS NULL OR r IS NULL THEN 'missing_column'
                    WHEN day IS NULL THEN 'bad_date' WHEN id IS NULL THEN 'bad_id'
                    WHEN value IS NULL AND fields[r] IS NOT NULL THEN 'bad_return'
                    ELSE 'ok' END AS status
        FROM {explode_list_sql("headers", "lines", "file_id, received_at, d, b, r")}
        WHERE ord > 1 AND entry <> '')
"""

READ_TABLE = f"WITH {LOCAL_FEED} SELECT * FROM local_rows"

STANDARDIZE_RETURN_FILES = f"""
    WITH {_FILE_LINES}
    SELECT file_id, line_no, status, if(status = 'ok', day, NULL) AS as_of_date,
           if(status = 'ok', id, NULL) AS benchmark_id, if(status = 'ok', value, NULL) AS "return"
    FROM file_lines
"""

MERGE_RETURN_FILES = f"""
    WITH {_FILE_LINES}, {LOCAL_FEED},
    winners AS (
        SELECT id AS benchmark_id, day AS trade_date, value, file_id
        FROM file_lines WHERE status = 'ok' AND value IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, day ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT benchmark_id, trade_date, coalesce(value, s.total_return_local) AS total_return_local,
           file_id, CASE WHEN s.trade_date IS NULL THEN 'inserted'
                         WHEN file_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS change
    FROM local_days s FULL JOIN winners USING (benchmark_id, trade_date)
"""

MERGE_PRICE_REVISIONS = f"""
    WITH {PRICES}
    SELECT ticker, trade_date, close_price, adjusted_close, volume, fx_rate_to_usd, vendor_batch_id,
           count(*) OVER (PARTITION BY ticker, trade_date) AS n_versions
    FROM (SELECT DISTINCT * FROM price_rows WHERE close_price > 0 AND adjusted_close > 0)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY vendor_batch_id DESC NULLS LAST) = 1
"""

BUILD_USD_RETURNS = f"""
    WITH {LOCAL_FEED}
    SELECT benchmark_id, trade_date, fx_rate_to_usd,
           total_return_local * coalesce(fx_rate_to_usd, 1) AS total_return_usd,
           converted_return_usd
    FROM converted_days
"""

IMPORTED_POSITIONS = f"""
    imports AS (
        SELECT DISTINCT *, ['symbol', 'quantity', 'price', 'asset_class'] AS wanted
        FROM broker_imports),
    csv_imports AS (
        SELECT import_id, wanted, {_split_lines_sql("payload")} AS lines,
               {_fields("lower(lines[1])")} AS names,
               [line FOR line IN lines[2:] IF line <> ''] AS records
        FROM imports WHERE payload_format = 'csv'),
    json_imports AS (
        SELECT import_id, wanted,
               json_extract(if(json_valid(payload), payload, NULL), '$.holdings[*]') AS records
        FROM imports WHERE payload_format = 'json'),
    records AS (
        SELECT import_id, ord, [fields[list_position(names, name)] FOR name IN wanted] AS texts
        FROM (SELECT *, {_fields("entry")} AS fields
              FROM {explode_list_sql("csv_imports", "records", "import_id, wanted, names")})
        UNION ALL
        SELECT import_id, ord, [nullif(trim(entry ->> name, ' '), '') FOR name IN wanted]
        FROM {explode_list_sql("json_imports", "records", "import_id, wanted")}),
    imported AS (
        SELECT import_id, ord AS record_no, portfolio_id, upper(texts[1]) AS symbol,
               {_parse_decimal_sql("texts[2]")} AS quantity, {_parse_decimal_sql("texts[3]")} AS price,
               lower(texts[4]) AS asset_class, received_at
        FROM records JOIN imports USING (import_id)
        WHERE symbol IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL),
    newest_imported AS (
        SELECT *, quantity * price AS value FROM imported
        QUALIFY rank() OVER (
            PARTITION BY portfolio_id ORDER BY received_at DESC, import_id DESC) = 1)
"""

LOAD_BROKER_HOLDINGS = (
    f"WITH {IMPORTED_POSITIONS} SELECT * EXCLUDE (received_at) FROM imported"
)

MERGE_BROKER_HOLDINGS = f"""
    WITH {IMPORTED_POSITIONS}, {POSITIONS},
    incoming AS (
        SELECT portfolio_id, symbol, import_id, sum(quantity) AS new_quantity
        FROM newest_imported GROUP BY ALL),
    outgoing AS (
        SELECT portfolio_id, upper(trim(p.symbol, ' ')) AS symbol, import_id,
               sum(coalesce(quantity, 0)) AS old_quantity
        FROM positions p JOIN (SELECT DISTINCT portfolio_id, import_id FROM incoming)
             USING (portfolio_id)
        WHERE trim(p.symbol, ' ') <> '' GROUP BY 1, 2, 3)
    SELECT portfolio_id, symbol, import_id, old_quantity, new_quantity,
           CASE WHEN old_quantity IS NULL THEN 'opened' WHEN new_quantity IS NULL THEN 'closed'
                WHEN abs(new_quantity - old_quantity) > 1e-6 THEN 'resized'
                ELSE 'unchanged' END AS change
    FROM incoming FULL JOIN outgoing USING (portfolio_id, symbol, import_id)
"""


def _last_non_null_sql(column: str) -> str:
    last_value_expr = f"last({column} ORDER BY e.created_at, event_id)"
    return f"{last_value_expr} FILTER ({column} IS NOT NULL) AS {column}"


ACTION_STATES = f"""
    SELECT action_id, {_last_non_null_sql("user_id")}, {_last_non_null_sql("action_type")},
           {_last_non_null_sql("status")}, {_last_non_null_sql("payload")}, min(e.created_at) AS created_at,
           max(e.created_at) AS updated_at, count(DISTINCT event_id) AS n_events
    FROM action_events e GROUP BY 1
"""

MERGE_ACTION_QUEUE = f"""
    WITH open_actions AS (
        SELECT action_id, user_id, if(json_valid(payload), payload, NULL) AS details
        FROM ({ACTION_STATES})
        WHERE action_type = 'rebalance'
          AND status IN ('suggested', 'deferred', 'accepted', 'queued'))
    SELECT portfolio_id, asset_class, p.user_id, direction, amount,
           min(action_id) AS open_action_id,
           if(open_action_id IS NULL, 'inserted', 'already_open') AS outcome
    FROM ({REBALANCE_ACTIONS}) JOIN portfolios p USING (portfolio_id)
    LEFT JOIN open_actions a ON a.user_id = p.user_id
         AND (details ->> 'asset_class') = asset_class AND (details ->> 'direction') = direction
    GROUP BY 1, 2, 3, 4, 5
"""

# Represent each trade as an interval of its position's cumulative buy or sell quantity.
_TRADE_SPANS = f"""
    {POSITIONS}, {IMPORTED_POSITIONS},
    uploads AS (
        SELECT DISTINCT portfolio_id, import_id,
               dense_rank() OVER (PARTITION BY portfolio_id ORDER BY received_at, import_id) AS step
        FROM imported),
    stored_lots AS (
        SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol)
        FROM positions SEMI JOIN uploads USING (portfolio_id)
        WHERE trim(positions.symbol, ' ') <> '' AND quantity IS NOT NULL),
    listed AS (
        SELECT portfolio_id, symbol, 0 AS step, sum(quantity) AS held,
               last(price ORDER BY holding_id) AS quote
        FROM stored_lots GROUP BY ALL
        UNION ALL
        SELECT portfolio_id, symbol, step, sum(quantity), first(price ORDER BY record_no)
        FROM imported JOIN uploads USING (portfolio_id, import_id) GROUP BY ALL),
    trades AS (
        SELECT portfolio_id, symbol, 0 AS step, holding_id, quantity, unit_cost AS price
        FROM stored_lots
        UNION ALL BY NAME
        SELECT portfolio_id, symbol, step, import_id,
               coalesce(held, 0) - lag(coalesce(held, 0)) OVER history AS quantity,
               last_value(quote IGNORE NULLS) OVER history AS price
        FROM (SELECT DISTINCT portfolio_id, symbol FROM listed)
        JOIN (FROM uploads UNION SELECT portfolio_id, NULL, 0 FROM uploads) USING (portfolio_id)
        LEFT JOIN listed USING (portfolio_id, symbol, step)
        WINDOW history AS (PARTITION BY portfolio_id, symbol ORDER BY step)),
    spans AS (
        SELECT *, sum(abs(quantity)) OVER side AS high, high - abs(quantity) AS low
        FROM trades WHERE abs(quantity) > 1e-6
        WINDOW side AS (PARTITION BY portfolio_id, symbol, quantity > 0 ORDER BY step, holding_id))
"""

REALIZED_GAINS = f"""
    WITH {_TRADE_SPANS},
    matches AS (
        SELECT portfolio_id, symbol, trade.import_id, lot.low, lot.price AS unit_cost,
               trade.price AS trade_price, sign(lot.quantity) AS side,
               least(lot.high, trade.high) - greatest(lot.low, trade.low) AS closed
        FROM spans lot JOIN spans trade USING (portfolio_id, symbol)
        WHERE lot.quantity * trade.quantity < 0 AND lot.step < trade.step)
    SELECT portfolio_id, symbol, import_id,
           row_number() OVER (PARTITION BY import_id, symbol ORDER BY low) AS seq,
           side * closed AS quantity, unit_cost, trade_price,
           quantity * (trade_price - unit_cost) AS realized_gain
    FROM matches WHERE closed > 1e-6
"""

OPEN_LOTS = f"""
    WITH {_TRADE_SPANS},
    rests AS (
        SELECT *, high - greatest(low, (
            SELECT max(high) FROM spans other
            WHERE (other.portfolio_id, other.symbol) = (lot.portfolio_id, lot.symbol)
              AND other.quantity * lot.quantity < 0)) AS rest
        FROM spans lot)
    SELECT portfolio_id, symbol, holding_id, import_id, sign(quantity) * rest AS quantity,
           price AS unit_cost
    FROM rests WHERE rest > 1e-6
"""

# Each iteration of the recursive CTE applies the next trade of every position.
AVERAGE_COST_LEDGER = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        WITH {_TRADE_SPANS}
        SELECT *, row_number() OVER (
            PARTITION BY portfolio_id, symbol ORDER BY step, holding_id) AS trade_no
        FROM spans),
    states (portfolio_id, symbol, trade_no, held, average_cost, closed, realized_gain) AS (
        SELECT DISTINCT portfolio_id, symbol, 0::BIGINT, 0e0, NULL::DOUBLE, 0e0, 0e0 FROM numbered
        UNION ALL
        SELECT portfolio_id, symbol, trade.trade_no,
               if(abs(held + quantity) > 1e-6, held + quantity, 0) AS now_held,
               CASE WHEN now_held = 0 THEN NULL WHEN held * now_held <= 0 THEN price
                    WHEN held * quantity < 0 THEN average_cost
                    ELSE (held * average_cost + quantity * price) / now_held END,
               if(held * quantity < 0, sign(held) * least(abs(held), abs(quantity)), 0) AS ended,
               if(ended = 0, 0, ended * (price - average_cost))
        FROM states JOIN numbered trade USING (portfolio_id, symbol)
        WHERE trade.trade_no = states.trade_no + 1)
    SELECT portfolio_id, symbol, holding_id, import_id, quantity, price, held, average_cost, closed,
           realized_gain
    FROM numbered JOIN states USING (portfolio_id, symbol, trade_no)
"""

GAINS_BY_METHOD = f"""
    WITH by_lots AS (
        SELECT import_id, symbol,
               if(count(realized_gain) = count(*), sum(realized_gain), NULL) AS lot_gain
        FROM ({REALIZED_GAINS}) GROUP BY ALL),
    compared AS (
        SELECT *, lot_gain + realized_gain IS NOT NULL AS is_priced
        FROM by_lots JOIN ({AVERAGE_COST_LEDGER}) USING (import_id, symbol))
    SELECT portfolio_id, count(*) AS n_closing, count(*) FILTER (NOT is_priced) AS n_unpriced,
           sum(lot_gain) FILTER (is_priced) AS fifo_gain,
           sum(realized_gain) FILTER (is_priced) AS average_gain
    FROM compared GROUP BY 1
"""
