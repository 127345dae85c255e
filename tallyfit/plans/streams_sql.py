"""DuckDB reference SQL for the final results of the queries in ``streams``."""

from tallyfit.plans.classifiers_sql import LOGISTIC_SCORES
from tallyfit.plans.scoring_sql import PREDICTED_RATINGS
from tallyfit.plans.words_sql import tokenize_sql


def _time_bucket_sql(time_col: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, {time_col} AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01')"


def _window_counts_sql(relation: str, time_col: str) -> str:
    return f"""
        SELECT window_end - INTERVAL 18 SECOND AS window_start, window_end, word, count(*) AS count
        FROM (SELECT *, {_time_bucket_sql(time_col, 12)} + to_seconds(unnest([12, 24])) AS window_end FROM {tokenize_sql(relation)})
        WHERE {time_col} AT TIME ZONE 'UTC' >= window_end - INTERVAL 18 SECOND GROUP BY ALL
    """


FEED_WORD_COUNTS = (
    f"SELECT word, count(*) AS count FROM {tokenize_sql('feed_lines')} GROUP BY word"
)

MESSAGE_WORD_COUNTS = f"""
    WITH messages AS (
        SELECT line FROM feed_lines
        QUALIFY sender IS NULL OR sent_at IS NULL OR row_number() OVER (PARTITION BY sender, sent_at, line) = 1
    )
    SELECT word, count(*) AS count FROM {tokenize_sql("messages")} GROUP BY word
"""

LANDED_LINES = f"""
    SELECT arrival_id, {_time_bucket_sql("ts", 6)} AS batch_start, ts AT TIME ZONE 'UTC' AS ts, sender,
           sent_at AT TIME ZONE 'UTC' AS sent_at, line
    FROM feed_lines
"""

INTERVAL_COUNTS = f"""
    SELECT {_time_bucket_sql("ts", 6)} AS batch_start, word, count(*) AS count FROM {tokenize_sql("feed_lines")} GROUP BY ALL
"""

WINDOW_COUNTS = _window_counts_sql("feed_lines", "ts")

EVENT_TIME_WINDOW_COUNTS = _window_counts_sql(
    "(SELECT * FROM feed_lines WHERE abs(epoch_us(ts) - epoch_us(sent_at)) <= 30000000)",
    "sent_at",
)

RUNNING_UPDATES = f"""
    SELECT batch_start, word, count AS added,
           (sum(count) OVER (PARTITION BY word ORDER BY batch_start))::BIGINT AS total
    FROM ({INTERVAL_COUNTS})
"""

RUNNING_TOP_WORDS = f"""
    WITH ends AS (SELECT DISTINCT {_time_bucket_sql("ts", 6)} + INTERVAL 6 SECOND AS batch_end FROM feed_lines),
    totals AS (
        SELECT batch_end, word, sum(count)::BIGINT AS count
        FROM ends JOIN ({INTERVAL_COUNTS}) ON batch_start < batch_end GROUP BY batch_end, word
    )
    SELECT batch_end, row_number() OVER (PARTITION BY batch_end ORDER BY count DESC, word)::INTEGER AS rank, word, count
    FROM totals QUALIFY rank <= 10
"""

ERROR_BY_DAY = f"""
    SELECT (rated_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_ratings, count(error) AS n_matched,
           sqrt(avg(error * error)) AS rmse
    FROM {PREDICTED_RATINGS} WHERE rated_at IS NOT NULL GROUP BY ALL
"""

PAGE_CLASSES = f"SELECT line_id, url, prediction, class_name FROM ({LOGISTIC_SCORES})"
