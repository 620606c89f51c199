"""Predefined queries that run the corpus operators on full tables, given (spark, data_dir).

Queries that can be expressed in SQL are followed by a brute-force reference implementation. The
reference SQL targets DuckDB and assumes small tables with unique ids.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, try_element_at, zeroifnull

from logsluice.llm import warc
from logsluice.llm.byte_bpe import ByteBpe, encode_documents, resolve_tokenizer_path
from logsluice.llm.columns import WORD_PATTERN
from logsluice.llm.jaccard_join import jaccard_components
from logsluice.llm.language_id import identify_languages, learn_dictionaries
from logsluice.llm.line_dedup import dedup_lines
from logsluice.llm.mixing import mix_sources
from logsluice.llm.quality_rules import STOP_WORDS, apply_quality_rules
from logsluice.llm.tables import read_corpus_table
from logsluice.llm.token_files import read_token_files, write_token_files
from logsluice.storage import new_work_folder_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
ENGLISH_TOKENIZER = "byte_bpe_50k.json"


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and check them against the prose thresholds."""
    quality_df = apply_quality_rules(_read_document_texts(spark, data_dir)).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


QUALITY_VERDICTS_SQL = rf"""
with parts as (
    select doc_id, coalesce(text, '') as whole, regexp_extract_all(whole, '{WORD_PATTERN}') as words,
           [l for l in string_split(whole, chr(10)) if regexp_matches(l, '{WORD_PATTERN}')] as lines
    from documents
), windows as (
    select doc_id, place, list(word) over ahead as run
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from parts)
    window ahead as (partition by doc_id order by place rows between current row and 7 following)
), repeats as (
    from windows where len(run) = 8 qualify count(*) over (partition by doc_id, run) > 1
), covered as (
    select doc_id, count(distinct place + step) as n from repeats, range(8) steps(step) group by all
), counts as (
    select doc_id, len(words) as n_words,
           coalesce(list_sum([len(w) for w in words]), 0)::bigint as word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
           len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(n, 0) as n_repeat_words,
           len([w for w in words if regexp_matches(w, '\pL')]) as n_letter_words,
           len([w for w in words if lower(w) in {tuple(sorted(STOP_WORDS))}]) as n_stop_words,
           len(lines) as n_lines,
           len([l for l in lines if regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')]) as n_bullet_lines,
           len([l for l in lines if regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) as n_ellipsis_lines
    from parts left join covered using (doc_id)
), judged as (
    select *, n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed,
           greatest(n_words, 1) as per_word, greatest(n_lines, 1) as per_line,
           [name for name in [
               if(n_words < 20, 'word_count', null),
               if(word_chars / per_word not between 2.5 and 12, 'mean_word_length', null),
               if(n_symbols / per_word > 0.1, 'symbols_per_word', null),
               if(n_letter_words / per_word < 0.7, 'letter_word_share', null),
               if(n_stop_words / per_word < 0.03, 'stop_word_share', null),
               if(n_dup_lines / per_line > 0.4, 'duplicate_line_share', null),
               if(n_bullet_lines / per_line > 0.9, 'bullet_line_share', null),
               if(n_ellipsis_lines / per_line > 0.3, 'ellipsis_line_share', null)
           ] if name is not null] as failed_rules
    from counts
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       not base_failed and len(failed_rules) = 0 as kept, n_letter_words, n_stop_words, n_lines,
       n_bullet_lines, n_ellipsis_lines, failed_rules
from judged
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    dictionaries = learn_dictionaries(docs.filter(~col("held_out")))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), dictionaries
    ).drop("text")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and hash the token ids and decoded bytes.

    ``n_chars`` is the end offset of the last token's span.
    """
    bpe = ByteBpe.from_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    encoded = encode_documents(
        _read_document_texts(spark, data_dir), bpe, packed=True, spans=True, decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("token_ends", lit(-1)))
        .cast("bigint")
        .alias("n_chars"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line in the corpus exactly or within edit distance 1."""
    return dedup_lines(_read_document_texts(spark, data_dir))


TEXTS_WITHOUT_REPEATED_LINES_SQL = f"""
with lines as (
    select *, regexp_matches(line, '{WORD_PATTERN}') as has_word,
           row_number() over (order by doc_id, line_no) as place
    from (
        select doc_id, unnest(pieces) as line, generate_subscripts(pieces, 1) as line_no
        from (select doc_id, string_split(text, chr(10)) as pieces from documents)
    )
), firsts as (
    select line, min(place) as place from lines where has_word group by line
), ends as (
    -- One edit cannot touch both ends of a line that is this long.
    select *, unnest([left(line, 11), right(line, 11)]) as edge from firsts where len(line) >= 24
), near_repeats as (
    select a.place
    from ends a join ends b on a.edge = b.edge and b.place < a.place
        and abs(len(a.line) - len(b.line)) <= 1
    where list_bool_or([
        left(a.line, n) = left(b.line, n)
        and (a.line[n + 2:] in (b.line[n + 1:], b.line[n + 2:]) or a.line[n + 1:] = b.line[n + 2:])
        for n in range(len(a.line) + 1)
    ])
), judged as (
    select *, has_word and place not in (select place from firsts except from near_repeats) as goes
    from lines
)
select doc_id,
       case when count(line) > 0 then
           coalesce(string_agg(line, chr(10) order by line_no) filter (not goes), '') end as text,
       count(*) filter (has_word) as n_lines, count(*) filter (goes) as n_removed
from documents left join judged using (doc_id) group by doc_id
"""


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size, with nearly uniform source weights."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents")).docs


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 85% on 4-word shingles."""
    return jaccard_components(
        _read_document_texts(spark, data_dir), shingle_words=4, min_percent=85
    )


SIMILARITY_COMPONENTS_SQL = f"""
with recursive parts as (
    select doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') as folded,
           regexp_extract_all(folded, '{WORD_PATTERN}') as words
    from documents
), shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead as shingle
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from parts)
    window ahead as (partition by doc_id order by place rows between current row and 3 following)
    qualify place = 1 or count(*) over ahead = 4
), sets as (
    select *, count(*) over (partition by doc_id) as size from shingles
), links as (
    select a.doc_id as one, b.doc_id as other from sets a join sets b using (shingle)
    group by one, other, a.size, b.size having 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach(doc_id, member) as (
    select doc_id, doc_id from documents
    union select doc_id, other from reach join links on member = one
)
select doc_id, (select count(*) from shingles s where s.doc_id = reach.doc_id) as n_shingles,
       min(member) as component_id
from reach group by doc_id
"""


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token files and return each document's offset and checksum."""
    bpe = ByteBpe.from_json(resolve_tokenizer_path(ENGLISH_TOKENIZER))
    output_dir = new_work_folder_path(spark, "tokens")
    write_token_files(_read_document_texts(spark, data_dir), bpe, output_dir, end_id=0)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back, and resolve revisit records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    files = warc.write_archives(pages, new_work_folder_path(spark, "archives"))
    return warc.resolve_revisits(warc.read_archives(files, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


ARCHIVE_INDEX_SQL = f"""
with captures as (
    select page_id, coalesce(url, '{warc.NO_URL}') as address, coalesce(html, '') as payload,
           unhex(sha1(payload))::bit::varchar as bits,
           min(page_id) over (partition by coalesce(html, '')) as original
    from pages
)
select page_id, strlen(payload) as payload_bytes,
       array_to_string([
           '{ascii_uppercase}234567'[('0b' || bits[n:n + 4])::int + 1] for n in range(1, 160, 5)
       ], '') as payload_digest,
       if(page_id = original, 'response', 'revisit') as record_type,
       nullif(original, page_id) as refers_to,
       coalesce(array_to_string([
           if(c between '!' and '~', c, url_encode(c)) for c in string_split(address, '')
       ], ''), '') as url
from captures
"""
