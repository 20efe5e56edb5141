"""Word queries over the data lake tables, with reference SQL that defines their expected results."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import sql_fragments as sql
from tallyflow.plans.workspace import scratch_folder, scratch_table
from tallyflow.sinks.files import read_csv_output
from tallyflow.sources.lake import load, load_text
from tallyflow.words import custom, daily, estimates, files, vocabulary

FIRST_SNAPSHOT_TIME = datetime(2022, 3, 5, tzinfo=timezone.utc)


def wordcount_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_SNAPSHOT_TIME,
    num_runs: int = 7,
) -> DataFrame:
    """Write daily word count snapshots to timestamped folders (by default, at midnight for a week)."""
    output_dir = scratch_folder(spark, "snapshots")
    run_times = [first_run + timedelta(days=day) for day in range(num_runs)]
    text_files = load(spark, data_dir, "text_files")
    daily.run_snapshots(load_text(spark, data_dir), text_files, output_dir, run_times)
    snapshots = read_csv_output(
        spark, output_dir, "real_words string, count bigint, run string"
    )
    return snapshots.select("run", "real_words", "count")


WORDCOUNT_DAILY_SNAPSHOTS_SQL = f"""
    SELECT strftime(run_time, '%Y%m%d-%H%M%S') AS run, word AS real_words, count(*) AS count
    FROM {sql.token_rows(sql.LETTER_TOKENS)} JOIN text_files USING (file_path)
    JOIN generate_series(TIMESTAMP '2022-03-05', TIMESTAMP '2022-03-11', INTERVAL 1 DAY) r(run_time)
        ON timezone('UTC', created_at) < run_time
    GROUP BY ALL"""


def wordcount_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily word counts into all-time totals, replaying the last day to simulate a retry."""
    table = scratch_table(spark, "word_totals")
    lines = load_text(spark, data_dir)
    text_files = load(spark, data_dir, "text_files")
    if days := daily.run_totals_backfill(lines, text_files, table):
        daily.run_totals_merge(lines, text_files, days[-1], table)
    return spark.table(table)


WORDCOUNT_INCREMENTAL_MERGE_SQL = f"""
    SELECT word, count(*) AS count, min(day) AS first_day, max(day) AS last_day,
        count(DISTINCT day) AS days
    FROM {sql.WORDS} JOIN {sql.FILE_DAYS} USING (file_path) GROUP BY word"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of files, words and new words, with the cumulative vocabulary size."""
    return daily.compute_vocabulary_growth(
        load_text(spark, data_dir), load(spark, data_dir, "text_files")
    )


VOCABULARY_GROWTH_SQL = f"""
    WITH seen AS (
        SELECT day, word, min(day) OVER (PARTITION BY word) AS first_day
        FROM {sql.LOWER_WORDS} JOIN {sql.FILE_DAYS} USING (file_path))
    SELECT day, files, count(word) AS words, count(DISTINCT word) AS distinct_words,
        count(DISTINCT word) FILTER (first_day = day) AS new_words,
        (sum(new_words) OVER (ORDER BY day))::BIGINT AS vocabulary
    FROM (SELECT day, count(*) AS files FROM {sql.FILE_DAYS} GROUP BY day) LEFT JOIN seen USING (day)
    GROUP BY day, files"""


def daily_word_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 words per day with the largest day-over-day change in relative frequency."""
    return daily.compute_daily_word_shifts(
        load_text(spark, data_dir), load(spark, data_dir, "text_files")
    )


DAILY_WORD_SHIFTS_SQL = f"""
    WITH counts AS (
        SELECT day, word, count(*) AS n
        FROM {sql.LOWER_WORDS} JOIN {sql.FILE_DAYS} USING (file_path) GROUP BY ALL),
    totals AS (SELECT day, sum(n) AS total FROM counts GROUP BY day),
    compared AS (
        SELECT day, word, coalesce(n, 0) AS count, coalesce(earlier, 0) AS previous_count
        FROM counts
        FULL JOIN (SELECT day + 1 AS day, word, n AS earlier FROM counts) USING (day, word))
    SELECT c.day, (row_number() OVER (PARTITION BY c.day
            ORDER BY abs(count * y.total - previous_count * t.total) DESC, word))::INT AS rank,
        word, count, previous_count, count / t.total - previous_count / y.total AS shift
    FROM compared c JOIN totals t ON t.day = c.day JOIN totals y ON y.day = c.day - 1
    QUALIFY rank <= 100"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent tokens."""
    return vocabulary.top_words(load_text(spark, data_dir))


TOP_WORDS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS count
    FROM {sql.token_rows(sql.NONWORD_TOKENS)} GROUP BY word QUALIFY rank <= 100"""


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens by length."""
    return vocabulary.compute_word_length_histogram(load_text(spark, data_dir))


WORD_LENGTH_HISTOGRAM_SQL = f"""
    SELECT length(word)::INT AS len, count(*) AS count
    FROM {sql.token_rows(sql.NONWORD_TOKENS)} GROUP BY ALL"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative text coverage at each rank."""
    return vocabulary.compute_word_rank_coverage(load_text(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""
    SELECT word, count, row_number() OVER ranks AS rank,
        sum(count) OVER ranks / sum(count) OVER () AS coverage
    FROM (SELECT word, count(*) AS count FROM {sql.LOWER_WORDS} GROUP BY word)
    WINDOW ranks AS (ORDER BY count DESC, word)"""


def word_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with multiple case variants and the most frequent variant of each."""
    return vocabulary.find_word_case_variants(load_text(spark, data_dir))


WORD_CASE_VARIANTS_SQL = f"""
    SELECT upper(replace(spelling, 'ß', 'SS')) AS word, sum(n)::BIGINT AS count,
        count(*) AS spellings, first(spelling ORDER BY n DESC, spelling) AS top_spelling,
        max(n) AS top_count
    FROM (SELECT word AS spelling, count(*) AS n FROM {sql.WORDS} GROUP BY word)
    GROUP BY 1 HAVING spellings > 1"""


def word_frequency_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each genre's word frequencies."""
    text_files = load(spark, data_dir, "text_files")
    return vocabulary.fit_zipf_law(load_text(spark, data_dir), text_files)


WORD_FREQUENCY_LAW_FIT_SQL = f"""
    SELECT genre, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
        corr(y, x) ** 2 AS r_squared
    FROM (
        SELECT genre, ln(count(*)) AS y,
            ln(row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC)) AS x
        FROM {sql.LOWER_WORDS} JOIN text_files USING (file_path)
        WHERE genre IS NOT NULL GROUP BY genre, word HAVING count(*) > 1)
    GROUP BY genre HAVING count(DISTINCT y) > 1"""


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the token counts of the six tokenizers on the same text."""
    return vocabulary.compare_tokenizers(load_text(spark, data_dir))


TOKENIZER_COMPARISON_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS tokenizer, coalesce(sum(n), 0)::BIGINT AS tokens, count(*) AS distinct_tokens,
        coalesce(sum(n) FILTER (word = ''), 0)::BIGINT AS empty_tokens,
        count(*) FILTER (n = 1) AS single_tokens
    FROM (SELECT word, count(*) AS n FROM {sql.token_rows(tokens)} GROUP BY word)"""
    for name, tokens in {
        "space": sql.SPACE_TOKENS,
        "letters": sql.LETTER_TOKENS,
        "word": sql.WORD_TOKENS,
        "nonword": sql.NONWORD_TOKENS,
        "ascii": sql.ASCII_TOKENS,
        "whitespace": sql.WHITESPACE_TOKENS,
    }.items()
)


def tokenizer_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose counts differ between the letters-only, Unicode and ASCII tokenizers."""
    return vocabulary.find_tokenizer_disagreements(load_text(spark, data_dir))


TOKENIZER_DISAGREEMENTS_SQL = f"""
    SELECT word, count(*) FILTER (rule = 'letters') AS letters_count,
        count(*) FILTER (rule = 'word') AS word_count, count(*) FILTER (rule = 'ascii') AS ascii_count
    FROM (
        SELECT 'letters' AS rule, word FROM {sql.token_rows(sql.LETTER_TOKENS)}
        UNION ALL SELECT 'word', word FROM {sql.WORDS}
        UNION ALL SELECT 'ascii', word FROM {sql.token_rows(sql.ASCII_TOKENS)})
    GROUP BY word HAVING letters_count <> word_count OR word_count <> ascii_count"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return files.get_top_words_per_file(load_text(spark, data_dir))


TOP_WORDS_PER_FILE_SQL = f"""
    SELECT file_path,
        (row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, word))::INT AS rank,
        word, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY file_path) AS share
    FROM {sql.LOWER_WORDS} GROUP BY file_path, word QUALIFY rank <= 10"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords in each file by TF-IDF score."""
    return files.extract_file_keywords(load_text(spark, data_dir))


FILE_KEYWORDS_SQL = f"""
    WITH counts AS (
        SELECT file_path, word, count(*) AS count, count(*) OVER (PARTITION BY word) AS holders,
            count(DISTINCT file_path) OVER () AS files
        FROM {sql.LOWER_WORDS} GROUP BY file_path, word)
    SELECT file_path,
        (row_number() OVER (PARTITION BY file_path ORDER BY round(score, 6) DESC, word))::INT AS rank,
        word, count, score
    FROM (SELECT *, count * ln(files / holders) AS score FROM counts WHERE holders < files)
    QUALIFY rank <= 5"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index from each word to the files and lines that contain it."""
    table = scratch_table(spark, "word_index")
    files.run_inverted_index(load_text(spark, data_dir), table)
    return spark.table(table)


INVERTED_INDEX_SQL = f"""
    SELECT word, file_path, count(*) AS count, count(DISTINCT line_no) AS lines,
        min(line_no) AS first_line_no, count(*) OVER (PARTITION BY word) AS word_files
    FROM {sql.LOWER_WORDS} GROUP BY word, file_path"""


def folder_word_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file, line, byte, word and distinct word counts per folder, including subfolders."""
    return files.compute_folder_word_rollup(load_text(spark, data_dir))


FOLDER_WORD_ROLLUP_SQL = f"""
    WITH folders AS (
        SELECT DISTINCT file_path, left(file_path, cut) AS folder
        FROM (SELECT file_path, unnest(range(length(file_path) + 1)) AS cut
            FROM (SELECT DISTINCT file_path FROM text_lines))
        WHERE cut = 0 OR file_path[cut] = '/'),
    words AS (
        SELECT folder, count(*) AS words, count(DISTINCT word) AS distinct_words
        FROM {sql.WORDS} JOIN folders USING (file_path) GROUP BY folder)
    SELECT folder, count(DISTINCT file_path) AS files, count(*) AS lines,
        sum(strlen(body) + 1)::BIGINT AS bytes, coalesce(max(words), 0) AS words,
        coalesce(max(distinct_words), 0) AS distinct_words
    FROM text_lines JOIN folders USING (file_path) LEFT JOIN words USING (folder) GROUP BY folder"""


def name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each user's first name in the text."""
    return files.count_name_mentions(
        load(spark, data_dir, "users"), load_text(spark, data_dir)
    )


NAME_MENTIONS_SQL = f"""
    SELECT firstname, name_count, count(word) AS mentions, count(DISTINCT file_path) AS files
    FROM (SELECT firstname, count(*) AS name_count FROM users WHERE firstname NOT NULL GROUP BY 1)
    LEFT JOIN {sql.WORDS} ON word = firstname GROUP BY ALL"""


WORD_PAIR_COUNTS_SQL = f"""
    WITH placed AS (
        SELECT file_path, line_no, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, {sql.WORD_TOKENS} AS words FROM text_lines)),
    pairs AS (
        SELECT word AS first_word,
            lead(word) OVER (PARTITION BY file_path ORDER BY line_no, place) AS second_word
        FROM placed QUALIFY second_word IS NOT NULL)
    SELECT *, count * sum(count) OVER () / (sum(count) OVER (PARTITION BY first_word)
        * sum(count) OVER (PARTITION BY second_word)) AS lift
    FROM (SELECT first_word, second_word, count(*) AS count FROM pairs GROUP BY ALL)
    QUALIFY count > 1"""


_PAGERANK_ITERATION_CTES = ",".join(
    f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT word, 0.15 / size + 0.85 * (coalesce(inflow, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{step} ANTI JOIN edges ON word = source
        ) / size) AS score
        FROM nodes LEFT JOIN (
            SELECT target AS word, sum(score * share) AS inflow
            FROM edges JOIN scores_{step} s ON s.word = source GROUP BY target) USING (word))"""
    for step in range(10)
)
WORD_GRAPH_RANK_SQL = f"""
    WITH nodes AS MATERIALIZED (
        SELECT word, count(*) OVER () AS size FROM {sql.LOWER_WORDS} GROUP BY word),
    edges AS MATERIALIZED (
        SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
        FROM (SELECT lower(unnest(words[:-2])) AS source, lower(unnest(words[2:])) AS target
            FROM (SELECT {sql.WORD_TOKENS} AS words FROM text_lines) WHERE len(words) > 1)
        GROUP BY source, target),
    scores_0 AS (SELECT word, 1 / size AS score FROM nodes), {_PAGERANK_ITERATION_CTES}
    SELECT word, score FROM scores_10"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative vocabulary sizes from stored daily sketches."""
    table = scratch_table(spark, "daily_summaries")
    text_files = load(spark, data_dir, "text_files")
    estimates.run_daily_summaries(load_text(spark, data_dir), text_files, table)
    return estimates.estimate_daily_vocabulary(spark.table(table))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the text."""
    return estimates.find_frequent_words(load_text(spark, data_dir))


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each user's first name occurs from a single stored frequency sketch."""
    table = scratch_table(spark, "frequency_summary")
    estimates.run_frequency_summary(load_text(spark, data_dir), table)
    first_names = (
        load(spark, data_dir, "users").select(F.col("firstname").alias("word")).dropna()
    )
    return estimates.estimate_word_counts(spark.table(table), first_names)


def paragraph_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and paragraph statistics for each file by folding over its lines."""
    return custom.compute_paragraph_stats(load_text(spark, data_dir))


PARAGRAPH_FIGURES_SQL = f"""
    SELECT file_path, sum(size)::BIGINT AS words, count(*) FILTER (size > 0) AS paragraphs,
        max(size)::BIGINT AS longest_paragraph
    FROM (
        SELECT file_path, sum(n) AS size
        FROM (SELECT *, sum((n = 0)::INT) OVER (PARTITION BY file_path ORDER BY line_no) AS breaks
            FROM (SELECT file_path, line_no, len({sql.WORD_TOKENS}) AS n FROM text_lines))
        GROUP BY file_path, breaks)
    GROUP BY file_path"""


def uncomposed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that are not in Unicode Normalization Form C (NFC)."""
    return custom.find_non_nfc_lines(load(spark, data_dir, "text_lines"))


# DuckDB's normalizer stops at a NUL character, so replace NULs with spaces first.
UNCOMPOSED_LINES_SQL = """
    SELECT * FROM text_lines
    WHERE replace(body, chr(0), ' ') <> nfc_normalize(replace(body, chr(0), ' '))"""


def hyphenated_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hyphenated compounds and their positions."""
    return custom.extract_hyphenated_compounds(load(spark, data_dir, "text_lines"))


HYPHENATED_COMPOUNDS_SQL = r"""
    WITH pieces AS (
        SELECT file_path, line_no, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, regexp_extract_all(body, '\p{L}+(?:-\p{L}+)*|\P{L}+') AS parts
            FROM text_lines))
    SELECT file_path, line_no,
        (sum(length(part)) OVER (PARTITION BY file_path, line_no ORDER BY place)
            - length(part) + 1)::INT AS position,
        part AS compound, len(string_split(part, '-'))::INT AS pieces
    FROM pieces QUALIFY regexp_matches(part, '^\p{L}+-')"""


def word_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count and up to three example locations, using a custom combiner."""
    return custom.summarize_word_occurrences(load_text(spark, data_dir))


WORD_SIGHTINGS_SQL = f"""
    SELECT word, sum(n)::BIGINT AS count,
        list(file_path || ':' || line_no ORDER BY file_path, line_no)[:3] AS places
    FROM (SELECT word, file_path, line_no, count(*) AS n FROM {sql.WORDS} GROUP BY ALL)
    GROUP BY word"""
