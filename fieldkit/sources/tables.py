"""Typed readers for the input tables.

Every scan names its schema, so a file with a drifted type fails at read time
instead of producing silently different features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "impressions": (
        "imp_id bigint, user_id bigint, site_id bigint, ad_category string, device string, "
        "event_time timestamp_ntz, loaded_at timestamp_ntz, age int, income double, "
        "bid_price double, label int, split string"
    ),
    "model_scores": "imp_id bigint, model string, score double, scored_at timestamp_ntz",
    "ffm_lines": "line_no bigint, line string",
    "text_examples": "guid string, text_a string, text_b string, keywords string, label string, split string",
    "text_scores": "guid string, repeat_no int, probs array<double>",
    "corpus_lines": "file_id bigint, line_no bigint, text string",
    "qa_articles": (
        "article_id bigint, title string, paragraphs array<struct<context:string, "
        "qas:array<struct<id:string, question:string, is_impossible:boolean, "
        "answers:array<struct<text:string, answer_start:int>>>>>>"
    ),
    "qa_predictions": "qid string, prediction string, null_prob double",
    "qa_window_logits": "qid string, window int, start_logits array<double>, end_logits array<double>",
    "tagged_tokens": "sent_id bigint, pos int, word string, tag string, pred_tag string",
    "graph_edges": "src bigint, dst bigint",
    "vocab": "token string, id int",
    "raw_files": "file_id bigint, path string, content string",
    "story_summaries": "file_id bigint, summary string",
    "bpe_merges": "rank bigint, left string, right string",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)
