"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each statement reads the input tables as views named after them
(``trade_landing``, ``curated_trades``, ``clearing_feed``, ``instruments``,
``job_nodes``, ``job_runs``). They restate the job definitions directly over
the raw tables, with DuckDB's JSON functions instead of Spark's reader, so
they check the Spark jobs rather than mirror them.

DuckDB specifics handled here: a JSON number's text is taken from the raw line
(its JSON functions re-render numbers through a double and lose digits),
decimal products are widened first (DuckDB types decimal(18,4) x
decimal(18,6) too narrowly), and exact half-up means are computed in integer
arithmetic because DuckDB's decimal ``avg`` returns a double.
"""

from __future__ import annotations

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def _field(name: str) -> str:
    """Text of one landed JSON field: strings as text, numbers exactly as written, NULL otherwise."""
    return (
        f"CASE WHEN NOT ok THEN NULL "
        f"WHEN json_type(line, '$.{name}') IN {_NUMBER_TYPES} "
        f"THEN regexp_extract(line, '\"{name}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1) "
        f"WHEN json_type(line, '$.{name}') = 'NULL' THEN NULL "
        f"ELSE line->>'$.{name}' END AS {name}"
    )


_FIELDS = ["trade_id", "version", "symbol", "side", "quantity", "price", "executed_at", "desk"]

# Landed lines with their eight fields as text (NULL for lines that are not JSON objects).
LANDED_CTE = (
    "landed_raw AS (SELECT source_file, (landed_at AT TIME ZONE 'UTC') AS landed_at, line, "
    "coalesce(json_valid(line), false) AND ltrim(line) LIKE '{%' AS ok FROM trade_landing), "
    "landed AS (SELECT source_file, landed_at, "
    + ", ".join(_field(f) for f in _FIELDS)
    + ", CASE WHEN NOT ok THEN line END AS corrupt_record FROM landed_raw)"
)

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"

# Typed rows: whole-number version, decimals rounded half up, UTC instant, upper-cased side.
TYPED_CTE = (
    LANDED_CTE
    + ", typed AS (SELECT trade_id, "
    "CASE WHEN regexp_full_match(version, '[+-]?[0-9]+') THEN TRY_CAST(version AS INTEGER) END AS version, "
    "symbol, upper(side) AS side, TRY_CAST(quantity AS DECIMAL(18,4)) AS quantity, "
    "TRY_CAST(price AS DECIMAL(18,6)) AS price, "
    f"CASE WHEN regexp_full_match(executed_at, '{_ISO}') "
    "THEN CAST(TRY_CAST(executed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS executed_at, "
    "desk, source_file, landed_at, corrupt_record FROM landed)"
)

_VALID_PREDICATE = (
    "trade_id IS NOT NULL AND executed_at IS NOT NULL AND coalesce(quantity > 0, false) "
    "AND coalesce(price > 0, false) AND coalesce(side IN ('BUY', 'SELL'), false)"
)

_TIE_ORDER = (
    "version DESC NULLS LAST, executed_at DESC NULLS LAST, price DESC NULLS LAST, quantity DESC NULLS LAST, "
    "side DESC NULLS LAST, symbol DESC NULLS LAST, desk DESC NULLS LAST"
)

VALID_CTE = TYPED_CTE + f", valid AS (SELECT * FROM typed WHERE {_VALID_PREDICATE})"

_TYPED_COLUMNS = "trade_id, version, symbol, side, quantity, price, executed_at, desk"

# Silver: latest valid row per trade with its exact notional.
SILVER_CTE = (
    VALID_CTE
    + ", silver AS (SELECT "
    + _TYPED_COLUMNS
    + ", CAST(quantity AS DECIMAL(19,4)) * price AS notional FROM valid "
    f"QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY {_TIE_ORDER}) = 1)"
)


def _half_up_mean(column: str, scale_in: int, scale_out: int, precision_out: int) -> str:
    """Exact mean of a positive decimal column rounded half up, built from integer arithmetic."""
    units = f"CAST(sum({column}) * {10 ** scale_in} AS HUGEINT)"
    shift = 10 ** (scale_out - scale_in)
    scaled = f"((2 * {units} * {shift} + count(*)) // (2 * count(*)))"
    text = f"CAST({scaled} // {10 ** scale_out} AS VARCHAR) || '.' || lpad(CAST({scaled} % {10 ** scale_out} AS VARCHAR), {scale_out}, '0')"
    return f"CAST({text} AS DECIMAL({precision_out},{scale_out}))"


GOLD_CTE = (
    SILVER_CTE
    + ", gold AS (SELECT CAST(executed_at AS DATE) AS trade_date, symbol, desk, side, "
    "count(*) AS trade_count, CAST(sum(quantity) AS DECIMAL(28,4)) AS total_quantity, "
    "CAST(sum(notional) AS DECIMAL(38,10)) AS total_notional, "
    + _half_up_mean("price", 6, 10, 22)
    + " AS avg_price FROM silver GROUP BY ALL)"
)

STAGED_CTE = (
    SILVER_CTE
    + ", staged AS (SELECT trade_id, version, symbol, side, quantity, price, "
    "TRY_CAST(notional AS DECIMAL(28,6)) AS notional, date_trunc('millisecond', executed_at) AS executed_at, desk "
    "FROM silver)"
)

_CURATED = (
    "curated AS (SELECT trade_id, version, symbol, side, quantity, price, notional, "
    "(executed_at AT TIME ZONE 'UTC') AS executed_at, desk, (updated_at AT TIME ZONE 'UTC') AS updated_at "
    "FROM curated_trades)"
)

PAIRED_CTE = (
    STAGED_CTE
    + ", "
    + _CURATED
    + ", paired AS (SELECT t.trade_id AS t_id, s.trade_id AS s_id, t.version AS t_version, s.version AS s_version, "
    "CASE WHEN t.trade_id IS NULL THEN 'inserted' WHEN s.trade_id IS NULL THEN 'target_only' "
    "WHEN s.version > t.version THEN 'updated' WHEN s.version = t.version THEN 'ignored_equal' "
    "ELSE 'ignored_older' END AS outcome, "
    "t.price AS t_price, s.price AS s_price, t.executed_at AS t_executed_at, s.executed_at AS s_executed_at "
    "FROM curated t FULL OUTER JOIN staged s ON t.trade_id = s.trade_id)"
)

_STATUS = (
    "CASE WHEN c.records IS NULL THEN 'MISSING_IN_CLEARING' WHEN o.trade_id IS NULL THEN 'MISSING_IN_TRADES' "
    "WHEN c.records > 1 THEN 'DUPLICATE_IN_CLEARING' "
    "WHEN o.symbol IS DISTINCT FROM c.symbol OR o.side IS DISTINCT FROM c.side THEN 'TERMS_BREAK' "
    "WHEN o.quantity IS DISTINCT FROM c.quantity THEN 'QUANTITY_BREAK' "
    "WHEN o.price IS DISTINCT FROM c.price THEN 'PRICE_BREAK' ELSE 'MATCHED' END"
)

_CLEARING = (
    "clear AS (SELECT trade_id, count(*) AS records, any_value(symbol) AS symbol, any_value(side) AS side, "
    "any_value(quantity) AS quantity, any_value(price) AS price FROM clearing_feed "
    "WHERE trade_id IS NOT NULL GROUP BY trade_id)"
)


def _reconciled(ours: str, notional_type: str) -> str:
    return (
        f"{_CLEARING}, reconciled AS (SELECT coalesce(o.trade_id, c.trade_id) AS trade_id, "
        "CAST(o.executed_at AS DATE) AS trade_date, o.symbol, o.side, o.quantity, o.price, o.desk, "
        f"CAST(o.notional AS {notional_type}) AS notional, "
        "CASE WHEN c.records = 1 THEN c.quantity END AS clearing_quantity, "
        "CASE WHEN c.records = 1 THEN c.price END AS clearing_price, "
        f"{_STATUS} AS status FROM {ours} o FULL OUTER JOIN clear c ON o.trade_id = c.trade_id)"
    )


RECONCILED_CTE = SILVER_CTE + ", " + _reconciled("silver", "DECIMAL(37,10)")

NORMALIZE_TRADES = f"WITH {TYPED_CTE} SELECT {_TYPED_COLUMNS}, source_file, landed_at FROM typed"

VALID_TRADES = f"WITH {VALID_CTE} SELECT {_TYPED_COLUMNS}, source_file, landed_at FROM valid"

TRADE_NOTIONAL = (
    f"WITH {VALID_CTE} SELECT {_TYPED_COLUMNS}, source_file, landed_at, "
    "CAST(quantity AS DECIMAL(19,4)) * price AS notional FROM valid"
)

QUARANTINE_TRADES = (
    f"WITH {TYPED_CTE} SELECT {_TYPED_COLUMNS}, source_file, landed_at, "
    "list_filter([CASE WHEN trade_id IS NULL THEN 'missing_trade_id' END, "
    "CASE WHEN executed_at IS NULL THEN 'missing_executed_at' END, "
    "CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_not_positive' END, "
    "CASE WHEN NOT coalesce(price > 0, false) THEN 'price_not_positive' END, "
    "CASE WHEN NOT coalesce(side IN ('BUY', 'SELL'), false) THEN 'side_not_buy_sell' END], lambda x: x IS NOT NULL) "
    f"AS reasons FROM typed WHERE NOT ({_VALID_PREDICATE})"
)

TRANSFORM_TRADES = f"WITH {SILVER_CTE} SELECT * FROM silver"

DAILY_ROLLUP = f"WITH {GOLD_CTE} SELECT * FROM gold"

CONFORM_CURATED = f"WITH {STAGED_CTE} SELECT * FROM staged"

CONTRACT_VIOLATIONS = (
    f"WITH {STAGED_CTE}, checks AS ("
    + " UNION ALL ".join(
        [
            f"SELECT trade_id, '{c}' AS \"column\", 'not_null' AS rule FROM staged WHERE {c} IS NULL"
            for c in ["trade_id", "version", "symbol", "side", "quantity", "price", "notional", "executed_at"]
        ]
        + [
            f"SELECT trade_id, '{c}', 'too_long' FROM staged WHERE length({c}) > {n}"
            for c, n in [("trade_id", 64), ("symbol", 24), ("side", 4), ("desk", 48)]
        ]
    )
    + ") SELECT DISTINCT * FROM checks"
)

MERGE_OUTCOME_COUNTS = (
    f"WITH {PAIRED_CTE}, outcomes(outcome, ord) AS (VALUES ('inserted', 0), ('updated', 1), ('ignored_equal', 2), "
    "('ignored_older', 3), ('target_only', 4)) "
    "SELECT o.outcome, count(p.outcome) AS rows FROM outcomes o LEFT JOIN paired p ON p.outcome = o.outcome "
    "GROUP BY o.outcome, o.ord ORDER BY o.ord"
)

MERGE_INSERTS = (
    f"WITH {STAGED_CTE}, {_CURATED} SELECT s.* FROM staged s "
    "WHERE NOT EXISTS (SELECT 1 FROM curated c WHERE c.trade_id = s.trade_id)"
)

MERGE_UPDATES = (
    f"WITH {STAGED_CTE}, {_CURATED} SELECT s.* FROM staged s "
    "WHERE EXISTS (SELECT 1 FROM curated c WHERE c.trade_id = s.trade_id AND s.version > c.version)"
)

MERGE_STAGING_INTO_CURATED = (
    f"WITH {STAGED_CTE}, {_CURATED} "
    "SELECT s.*, TIMESTAMP '2026-08-15 00:00:00' AS updated_at FROM staged s "
    "LEFT JOIN curated c ON c.trade_id = s.trade_id WHERE c.trade_id IS NULL OR s.version > c.version "
    "UNION ALL SELECT c.* FROM curated c LEFT JOIN staged s ON c.trade_id = s.trade_id "
    "WHERE s.trade_id IS NULL OR NOT coalesce(s.version > c.version, false)"
)

CURATED_CHANGE_FEED = (
    f"WITH {PAIRED_CTE} SELECT s_id AS trade_id, "
    "CASE WHEN outcome = 'inserted' THEN 'insert' ELSE 'update' END AS change_type, "
    "t_version AS old_version, s_version AS new_version, t_price AS old_price, s_price AS new_price, "
    "CAST(t_executed_at AS DATE) AS old_trade_date, CAST(s_executed_at AS DATE) AS new_trade_date "
    "FROM paired WHERE outcome IN ('inserted', 'updated')"
)

TRADES_ON_DATE = (
    f"WITH {_CURATED} SELECT * FROM curated "
    "WHERE executed_at >= TIMESTAMP '2026-07-01 00:00:00' AND executed_at < TIMESTAMP '2026-07-02 00:00:00'"
)

DAILY_SUMMARY = (
    f"WITH {_CURATED} SELECT symbol, desk, side, count(*) AS trade_count, "
    "CAST(sum(quantity) AS DECIMAL(28,4)) AS total_quantity, CAST(sum(notional) AS DECIMAL(38,6)) AS total_notional, "
    + _half_up_mean("price", 6, 6, 22)
    + " AS avg_price FROM curated "
    "WHERE CAST(executed_at AS DATE) = DATE '2026-07-01' GROUP BY symbol, desk, side "
    "ORDER BY total_notional DESC, symbol ASC NULLS FIRST, desk ASC NULLS FIRST, side ASC NULLS FIRST"
)

SYMBOL_TIME_LOOKUP = (
    f"WITH {_CURATED} SELECT trade_id, executed_at, notional FROM curated WHERE symbol = 'KVX' "
    "AND executed_at >= TIMESTAMP '2026-07-01 00:00:00' AND executed_at < TIMESTAMP '2026-07-08 00:00:00'"
)

ENRICH_INSTRUMENTS = (
    f"WITH {SILVER_CTE} SELECT s.*, i.instrument_name, i.sector, i.currency FROM silver s "
    "LEFT JOIN instruments i ON i.symbol = s.symbol"
)

UNMATCHED_SYMBOLS = (
    f"WITH {SILVER_CTE} SELECT symbol, count(*) AS trades, CAST(min(executed_at) AS DATE) AS first_trade_date, "
    "CAST(max(executed_at) AS DATE) AS last_trade_date FROM silver s WHERE symbol IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = s.symbol) GROUP BY symbol"
)

SUGGEST_LISTED_SYMBOLS = (
    f"WITH unmatched AS ({UNMATCHED_SYMBOLS}), "
    "pairs AS (SELECT u.symbol, i.symbol AS listed, upper(trim(u.symbol)) AS traded, upper(trim(i.symbol)) AS name FROM unmatched u, instruments i), "
    "near AS (SELECT symbol, listed, CASE WHEN starts_with(traded, name || '-') THEN 1 ELSE levenshtein(traded, name) END AS distance FROM pairs), "
    "best AS (SELECT symbol, distance, count(*) AS candidates, min(listed) AS listed FROM near WHERE distance <= 1 "
    "GROUP BY symbol, distance QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY distance) = 1) "
    "SELECT u.symbol, u.trades, b.distance, coalesce(b.candidates, 0), CASE WHEN b.candidates = 1 THEN b.listed END "
    "FROM unmatched u LEFT JOIN best b USING (symbol)"
)

CURATED_ID_LOOKUP = (
    "SELECT * FROM curated_trades WHERE trade_id IN "
    "(SELECT trade_id FROM (SELECT trade_id FROM clearing_feed ORDER BY cleared_at DESC, clearing_id DESC LIMIT 100))"
)

DEPENDENCY_LOOPS = (
    "WITH RECURSIVE needs AS (SELECT DISTINCT lower(name) AS a, lower(entry) AS b FROM (SELECT name, unnest(depends_on) AS entry FROM job_nodes) "
    "WHERE lower(entry) IN (SELECT lower(name) FROM job_nodes)), "
    "reach AS (SELECT a, b FROM needs UNION SELECT r.a, n.b FROM reach r JOIN needs n ON r.b = n.a) "
    "SELECT r.a, min(r.b), count(*) FROM reach r JOIN reach back ON back.a = r.b AND back.b = r.a GROUP BY r.a"
)

WHOLE_RUN_HISTORY = (
    "WITH timed AS (SELECT coalesce(started_at, completed_at) AS b, greatest(coalesce(started_at, completed_at), completed_at) AS e, "
    "lower(job_name) AS job, status FROM job_runs WHERE coalesce(started_at, completed_at) IS NOT NULL), "
    "marked AS (SELECT *, coalesce(b >= max(e) OVER (ORDER BY b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 10 MINUTE, true) AS opens FROM timed), "
    "numbered AS (SELECT *, sum(opens::INT) OVER (ORDER BY b ROWS UNBOUNDED PRECEDING) AS n FROM marked) "
    "SELECT min(b), max(e), count(*), count(DISTINCT job), count(*) FILTER (status = 'Failed') FROM numbered GROUP BY n"
)

SECTOR_DAILY_NOTIONAL = (
    f"WITH {SILVER_CTE} SELECT CAST(s.executed_at AS DATE) AS trade_date, i.sector, count(*) AS trade_count, "
    "CAST(sum(s.notional) AS DECIMAL(38,10)) AS total_notional, "
    "CAST(coalesce(sum(CASE WHEN s.side = 'BUY' THEN s.notional END), 0) AS DECIMAL(38,10)) AS buy_notional, "
    "CAST(coalesce(sum(CASE WHEN s.side = 'SELL' THEN s.notional END), 0) AS DECIMAL(38,10)) AS sell_notional "
    "FROM silver s LEFT JOIN instruments i ON i.symbol = s.symbol GROUP BY ALL"
)

EOD_RECONCILIATION = f"WITH {RECONCILED_CTE} SELECT * FROM reconciled"

RECONCILE_CURATED_CLEARING = f"WITH {_CURATED}, {_reconciled('curated', 'DECIMAL(28,6)')} SELECT * FROM reconciled"

EOD_DESK_SUMMARY = (
    f"WITH {RECONCILED_CTE} SELECT trade_date, desk, count_if(status <> 'MISSING_IN_TRADES') AS trade_count, "
    "CAST(coalesce(sum(CASE WHEN side = 'BUY' THEN notional END), 0) AS DECIMAL(38,10)) AS buy_notional, "
    "CAST(coalesce(sum(CASE WHEN side = 'SELL' THEN notional END), 0) AS DECIMAL(38,10)) AS sell_notional, "
    "count_if(status <> 'MATCHED') AS break_count FROM reconciled GROUP BY trade_date, desk"
)

RECONCILIATION_BREAK_COUNTS = (
    f"WITH {RECONCILED_CTE} SELECT trade_date, status, count(*) AS trades FROM reconciled GROUP BY trade_date, status"
)

DIM_CALENDAR = (
    f"WITH {GOLD_CTE}, span AS (SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS d "
    "FROM gold) SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week, "
    "CAST(d AS DATE) IN (SELECT trade_date FROM gold) AS has_trades FROM span"
)

DIM_SYMBOL = (
    f"WITH {GOLD_CTE} SELECT g.symbol, i.instrument_name, i.sector, i.currency "
    "FROM (SELECT DISTINCT symbol FROM gold) g LEFT JOIN instruments i ON i.symbol = g.symbol"
)

DIM_DESK = (
    f"WITH {GOLD_CTE} SELECT desk, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date "
    "FROM gold GROUP BY desk"
)

DIM_SIDE = f"WITH {GOLD_CTE} SELECT DISTINCT side FROM gold"

SLICED_MEASURES = (
    f"WITH {GOLD_CTE} SELECT symbol, side, CAST(sum(total_notional) AS DECIMAL(38,10)) AS total_notional, "
    "CAST(sum(trade_count) AS BIGINT) AS trade_count, "
    "CAST(sum(avg_price * CAST(trade_count AS DECIMAL(15,0))) AS DOUBLE) / CAST(sum(trade_count) AS DOUBLE) AS avg_price "
    "FROM gold GROUP BY symbol, side"
)

SLICED_MEASURES_SUBTOTALS = (
    f"WITH {GOLD_CTE} SELECT symbol, side, desk, CAST(GROUPING(symbol, side, desk) AS INTEGER) AS grouping_level, "
    "CAST(sum(total_notional) AS DECIMAL(38,10)) AS total_notional, CAST(sum(trade_count) AS BIGINT) AS trade_count, "
    "CAST(sum(avg_price * CAST(trade_count AS DECIMAL(15,0))) AS DOUBLE) / CAST(sum(trade_count) AS DOUBLE) AS avg_price "
    "FROM gold GROUP BY CUBE (symbol, side, desk)"
)

TIME_INTELLIGENCE = (
    f"WITH {GOLD_CTE}, daily AS (SELECT trade_date, symbol, CAST(sum(total_notional) AS DECIMAL(38,10)) AS day_notional "
    "FROM gold GROUP BY trade_date, symbol) SELECT trade_date, symbol, day_notional, "
    "CAST(sum(day_notional) OVER (PARTITION BY symbol, year(trade_date), month(trade_date) ORDER BY trade_date) "
    "AS DECIMAL(38,10)) AS mtd_notional, "
    "CAST(sum(day_notional) OVER (PARTITION BY symbol, year(trade_date) ORDER BY trade_date) AS DECIMAL(38,10)) "
    "AS ytd_notional, "
    "CAST(day_notional - lag(day_notional) OVER (PARTITION BY symbol ORDER BY trade_date) AS DECIMAL(38,10)) "
    "AS day_change FROM daily"
)

GOLD_DATE_RANGE = f"WITH {GOLD_CTE} SELECT * FROM gold WHERE trade_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-15'"

LANDING_FILE_MANIFEST = (
    f"WITH {TYPED_CTE} SELECT source_file, max(landed_at) AS landed_at, count(*) AS lines, "
    "count(corrupt_record) AS corrupt_lines, "
    f"count_if({_VALID_PREDICATE}) AS valid_lines, count_if(NOT ({_VALID_PREDICATE})) AS quarantined_lines, "
    "count(DISTINCT trade_id) AS distinct_trades FROM typed GROUP BY source_file"
)

REPEATED_LANDING_LINES = (
    "SELECT line, count(*) AS occurrences, count(DISTINCT source_file) AS files, "
    "min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at "
    "FROM trade_landing GROUP BY line HAVING count(*) > 1"
)

LATE_LANDINGS = (
    f"WITH {VALID_CTE} SELECT CAST(date_diff('day', CAST(executed_at AS DATE), CAST(landed_at AS DATE)) AS INTEGER) "
    "AS lateness_days, count(*) AS rows, count(DISTINCT trade_id) AS trades, count_if(version > 1) AS amendments "
    "FROM valid GROUP BY 1"
)

AMENDMENT_AUDIT = (
    f"WITH {VALID_CTE}, per_version AS (SELECT * FROM valid WHERE version IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY trade_id, version ORDER BY executed_at DESC NULLS LAST, "
    "price DESC NULLS LAST, quantity DESC NULLS LAST, side DESC NULLS LAST, symbol DESC NULLS LAST, "
    "desk DESC NULLS LAST) = 1), ends AS (SELECT trade_id, count(*) AS versions, min(version) AS first_version, "
    "max(version) AS latest_version, arg_min(price, version) AS first_price, arg_max(price, version) AS latest_price, "
    "arg_min(executed_at, version) AS first_at, arg_max(executed_at, version) AS last_at "
    "FROM per_version GROUP BY trade_id HAVING count(*) >= 2) "
    "SELECT trade_id, versions, first_version, latest_version, first_price, latest_price, "
    "CAST(latest_price - first_price AS DECIMAL(19,6)) AS price_change, "
    "CAST(first_at AS DATE) <> CAST(last_at AS DATE) AS moved_date FROM ends"
)

VERSION_TIE_REPORT = (
    f"WITH {VALID_CTE}, top AS (SELECT * FROM valid QUALIFY dense_rank() OVER (PARTITION BY trade_id "
    "ORDER BY version DESC NULLS LAST) = 1) SELECT trade_id, any_value(version) AS version, "
    "count(DISTINCT (symbol, side, quantity, price, executed_at, desk)) AS variants, count(*) AS rows "
    "FROM top GROUP BY trade_id HAVING count(DISTINCT (symbol, side, quantity, price, executed_at, desk)) >= 2"
)

QUARANTINE_REASON_COUNTS = (
    f"WITH q AS ({QUARANTINE_TRADES}) SELECT CAST(landed_at AS DATE) AS landing_date, rule, count(*) AS rows "
    "FROM (SELECT landed_at, unnest(reasons) AS rule FROM q) GROUP BY ALL"
)

LAYER_COUNTS = (
    f"WITH {PAIRED_CTE}, gold AS (SELECT DISTINCT CAST(executed_at AS DATE), symbol, desk, side FROM silver) "
    "SELECT 'bronze' AS layer, (SELECT count(*) FROM trade_landing) AS rows "
    "UNION ALL SELECT 'silver', (SELECT count(*) FROM silver) "
    f"UNION ALL SELECT 'quarantine', (SELECT count(*) FROM typed WHERE NOT ({_VALID_PREDICATE})) "
    "UNION ALL SELECT 'gold', (SELECT count(*) FROM gold) "
    "UNION ALL SELECT 'curated', (SELECT count(*) FROM paired)"
)

VALIDATE_JOB_DEFINITIONS = (
    "SELECT DISTINCT name, 'missing_command' AS kind, CAST(NULL AS VARCHAR) AS detail FROM job_nodes "
    "WHERE command IS NULL OR command = '' UNION "
    "SELECT DISTINCT name, 'unknown_dependency', entry FROM (SELECT name, unnest(depends_on) AS entry FROM job_nodes) e "
    "WHERE entry IS NOT NULL AND lower(entry) NOT IN (SELECT lower(name) FROM job_nodes WHERE name IS NOT NULL)"
)

DUPLICATE_JOB_NAMES = (
    "SELECT lower(name) AS name, count(*) AS definitions, count(DISTINCT name) AS spellings, "
    "count(DISTINCT (command, depends_on, machine, calendar, start_time, max_retries, priority, description)) > 1 "
    "AS conflicting FROM job_nodes GROUP BY lower(name) HAVING count(*) > 1"
)

RUN_HISTORY = (
    "SELECT run_id, job_name, status, attempt, started_at AT TIME ZONE 'UTC' AS started_at, "
    "completed_at AT TIME ZONE 'UTC' AS completed_at, error_message FROM job_runs "
    "ORDER BY started_at DESC NULLS LAST, run_id ASC"
)

LATEST_RUN_PER_JOB = (
    "SELECT lower(job_name) AS job_name, run_id, status, attempt, started_at AT TIME ZONE 'UTC' AS started_at, "
    "completed_at AT TIME ZONE 'UTC' AS completed_at FROM job_runs QUALIFY row_number() OVER ("
    "PARTITION BY lower(job_name) ORDER BY started_at DESC NULLS LAST, completed_at DESC NULLS LAST, run_id DESC) = 1"
)

JOB_RUN_STATS = (
    "SELECT lower(job_name) AS job_name, count(*) AS runs, count_if(status = 'Succeeded') AS succeeded, "
    "count_if(status = 'Failed') AS failed, count_if(status = 'Failed' AND attempt = 0) AS blocked, "
    "avg(CASE WHEN completed_at >= started_at THEN (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 END) "
    "AS avg_duration_seconds, "
    "max(CASE WHEN status = 'Succeeded' THEN started_at END) AT TIME ZONE 'UTC' AS last_success_at "
    "FROM job_runs GROUP BY lower(job_name)"
)

DESK_NET_POSITION = (
    f"WITH {SILVER_CTE} SELECT CAST(executed_at AS DATE) AS trade_date, desk, symbol, "
    "CAST(coalesce(sum(CASE WHEN side = 'BUY' THEN quantity END), 0) AS DECIMAL(28,4)) AS bought_quantity, "
    "CAST(coalesce(sum(CASE WHEN side <> 'BUY' THEN quantity END), 0) AS DECIMAL(28,4)) AS sold_quantity, "
    "CAST(sum(CASE WHEN side = 'BUY' THEN quantity ELSE -quantity END) AS DECIMAL(28,4)) AS net_quantity, "
    "CAST(sum(CASE WHEN side = 'BUY' THEN notional ELSE -notional END) AS DECIMAL(38,10)) AS net_notional, "
    "count(*) AS trade_count FROM silver GROUP BY ALL"
)

LOT_SIZE_EXCEPTIONS = (
    f"WITH {SILVER_CTE} SELECT s.trade_id, CAST(s.executed_at AS DATE) AS trade_date, s.symbol, s.desk, s.quantity, "
    "i.lot_size FROM silver s JOIN instruments i ON i.symbol = s.symbol "
    "WHERE i.lot_size > 0 AND s.quantity % i.lot_size <> 0"
)

CLEARING_LAG = (
    "SELECT clearing_member, CAST(date_diff('day', trade_date, CAST(cleared_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) "
    "AS lag_days, count(*) AS records, count(DISTINCT trade_id) AS trades FROM clearing_feed GROUP BY ALL"
)

BREAKS_BY_CLEARING_MEMBER = (
    f"WITH {RECONCILED_CTE} SELECT f.clearing_member, r.status, count(*) AS records, "
    "count(DISTINCT f.trade_id) AS trades FROM clearing_feed f JOIN reconciled r ON r.trade_id = f.trade_id "
    "GROUP BY ALL"
)

QUARANTINE_RATE_BY_LANDING_DAY = (
    f"WITH {TYPED_CTE} SELECT CAST(landed_at AS DATE) AS landing_date, count(*) AS lines, "
    f"count_if({_VALID_PREDICATE}) AS valid_lines, count_if(NOT ({_VALID_PREDICATE})) AS quarantined_lines, "
    f"count_if(NOT ({_VALID_PREDICATE})) / count(*) AS quarantined_share FROM typed GROUP BY 1"
)

# Query name -> reference SQL, for the jobs whose result this SQL states.
REFERENCE_SQL: dict[str, str] = {
    "normalize_trades": NORMALIZE_TRADES,
    "valid_trades": VALID_TRADES,
    "quarantine_trades": QUARANTINE_TRADES,
    "trade_notional": TRADE_NOTIONAL,
    "transform_trades": TRANSFORM_TRADES,
    "daily_rollup": DAILY_ROLLUP,
    "load_gold_rollup": DAILY_ROLLUP,
    "landing_to_gold": DAILY_ROLLUP,
    "gold_date_range": GOLD_DATE_RANGE,
    "conform_curated": CONFORM_CURATED,
    "contract_violations": CONTRACT_VIOLATIONS,
    "merge_outcome_counts": MERGE_OUTCOME_COUNTS,
    "merge_inserts": MERGE_INSERTS,
    "merge_updates": MERGE_UPDATES,
    "merge_staging_into_curated": MERGE_STAGING_INTO_CURATED,
    "curated_change_feed": CURATED_CHANGE_FEED,
    "trades_on_date": TRADES_ON_DATE,
    "daily_summary": DAILY_SUMMARY,
    "symbol_time_lookup": SYMBOL_TIME_LOOKUP,
    "enrich_instruments": ENRICH_INSTRUMENTS,
    "unmatched_symbols": UNMATCHED_SYMBOLS,
    "suggest_listed_symbols": SUGGEST_LISTED_SYMBOLS,
    "curated_id_lookup": CURATED_ID_LOOKUP,
    "dependency_loops": DEPENDENCY_LOOPS,
    "whole_run_history": WHOLE_RUN_HISTORY,
    "sector_daily_notional": SECTOR_DAILY_NOTIONAL,
    "eod_reconciliation": EOD_RECONCILIATION,
    "reconcile_curated_clearing": RECONCILE_CURATED_CLEARING,
    "eod_desk_summary": EOD_DESK_SUMMARY,
    "reconciliation_break_counts": RECONCILIATION_BREAK_COUNTS,
    "dim_calendar": DIM_CALENDAR,
    "dim_symbol": DIM_SYMBOL,
    "dim_desk": DIM_DESK,
    "dim_side": DIM_SIDE,
    "refresh_reporting_model": DAILY_ROLLUP,
    "sliced_measures": SLICED_MEASURES,
    "sliced_measures_subtotals": SLICED_MEASURES_SUBTOTALS,
    "time_intelligence": TIME_INTELLIGENCE,
    "landing_file_manifest": LANDING_FILE_MANIFEST,
    "repeated_landing_lines": REPEATED_LANDING_LINES,
    "late_landings": LATE_LANDINGS,
    "amendment_audit": AMENDMENT_AUDIT,
    "version_tie_report": VERSION_TIE_REPORT,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "layer_counts": LAYER_COUNTS,
    "validate_job_definitions": VALIDATE_JOB_DEFINITIONS,
    "duplicate_job_names": DUPLICATE_JOB_NAMES,
    "run_history": RUN_HISTORY,
    "latest_run_per_job": LATEST_RUN_PER_JOB,
    "job_run_stats": JOB_RUN_STATS,
    "desk_net_position": DESK_NET_POSITION,
    "lot_size_exceptions": LOT_SIZE_EXCEPTIONS,
    "clearing_lag": CLEARING_LAG,
    "breaks_by_clearing_member": BREAKS_BY_CLEARING_MEMBER,
    "quarantine_rate_by_landing_day": QUARANTINE_RATE_BY_LANDING_DAY,
}
