"""ML jobs over the logs: alias prediction, direction prediction and line template mining.

The classifiers are naive Bayes models over hashed tokens. Training is a single aggregation over
the training rows, and model size depends on the number of labels, not on the data volume.
"""

import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    avg,
    col,
    concat_ws,
    count,
    dayofmonth,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
    zeroifnull,
)

from logsluice.config.aliases import Specs
from logsluice.functions.times import utc_day
from logsluice.operators.joins import adaptive_lookup_join
from logsluice.operators.line_templates import (
    assign_line_templates,
    summarize_templates,
)
from logsluice.operators.parsing import FIRST, SECOND, alias_has_setting
from logsluice.operators.routing import LINE_KEY, deduplicate_lines
from logsluice.operators.store import MESSAGE_KEY, deduplicate_messages
from logsluice.sinks.tables import write_table
from logsluice.storage import cached

TRAIN = "TRAIN"
TEST = "TEST"
UNLABELLED = "UNLABELLED"
N_FEATURES = 1 << 13
SMOOTHING = 0.01

_log = logging.getLogger(__name__)


class PredictionResult(NamedTuple):
    """All scored rows, plus a one-row summary with ``n_test`` and the TEST split ``accuracy``."""

    rows: DataFrame
    accuracy: DataFrame


def predict_aliases(
    lines: DataFrame, specs: Specs, output_path: str
) -> PredictionResult:
    """Train an alias classifier on lines tagged with a known alias and score every line.

    Every fifth line of a file is held out as test data.
    """
    known_alias = col("known_alias")
    is_test = col("line_pos") % 5 == 0
    split = when(known_alias.isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)
    examples = (
        deduplicate_lines(lines.filter(col("line") != ""), "session_alias", "line")
        .withColumn(
            "known_alias", when(alias_has_setting(specs, "name"), col("session_alias"))
        )
        .withColumn("data_split", split)
    )
    tokens = regexp_extract_all("line", lit(r"\p{L}+"), 0)
    with cached(examples):
        scored, labels = _train_and_score(
            examples, tokens, "known_alias", f"{output_path}/model"
        )
        argmax_pos = array_position("chances", array_max("chances")).cast("int")
        predictions = scored.select(
            *LINE_KEY,
            "known_alias",
            "data_split",
            get(labels, argmax_pos - 1).alias("predicted_alias"),
            array_max("chances").alias("confidence"),
        )
        return _store(predictions, col("predicted_alias") == known_alias, output_path)


def predict_directions(
    stored_messages: DataFrame, output_path: str
) -> PredictionResult:
    """Train a direction classifier on message alias and body and score every message.

    Every fourth day of the month is held out, so republished duplicates stay in the same split.
    """
    split = when(dayofmonth(utc_day("message_ts")) % 4 == 0, TEST).otherwise(TRAIN)
    examples = deduplicate_messages(
        stored_messages.filter(col("body") != ""),
        "direction",
        "body",
        split.alias("data_split"),
    )
    # Tokens are words and short FIX tag=value pairs; other numbers are mostly ids and amounts.
    tokens = regexp_extract_all("body", lit(r"(?:\d++=)?\p{L}++|\b\d++=\d\b"), 0)
    # Prefix tokens with the alias: the two ends of a session log a message in opposite directions.
    prefixed_tokens = transform(
        array_append(tokens, ""), lambda token: concat_ws(" ", "session_alias", token)
    )
    with cached(examples):
        scored, labels = _train_and_score(
            examples, prefixed_tokens, "direction", f"{output_path}/model"
        )
        p_second = get("chances", array_position(labels, SECOND).cast("int") - 1)
        p_second = when(col("chances").isNotNull(), zeroifnull(p_second))
        predictions = scored.select(
            *MESSAGE_KEY, "direction", "data_split", p_second.alias("p_second")
        ).withColumn(
            "predicted_direction",
            when(col("p_second") > 0.5, SECOND).when(col("p_second") <= 0.5, FIRST),
        )
        return _store(
            predictions, col("predicted_direction") == col("direction"), output_path
        )


def mine_templates(lines: DataFrame, output_path: str) -> DataFrame:
    """Write ``lines`` with their templates and a ``templates`` table of counts and examples."""
    templated_lines = write_table(assign_line_templates(lines), f"{output_path}/lines")
    templates = write_table(
        summarize_templates(templated_lines), f"{output_path}/templates"
    )
    counts = templates.drop("example_line")
    return adaptive_lookup_join(
        templated_lines, counts, ["line_template"], LINE_KEY, "inner"
    ).select(*LINE_KEY, "n_tokens", "line_template", "template_lines")


def _train_and_score(
    examples: DataFrame, tokens: Column, label_col: str, model_path: str
) -> tuple[DataFrame, Column]:
    """Fit and save a model, then return the rows scored by the saved model and its class labels.

    Class probabilities are added as ``chances``. If there are no training rows, no model is
    fitted and the column is null.
    """
    tokenized = examples.withColumn("words", tokens)
    train_df = tokenized.filter(col("data_split") == TRAIN)
    if train_df.isEmpty():
        unscored = examples.withColumn("chances", lit(None).cast("array<double>"))
        return unscored, array().cast("array<string>")
    stages = [
        StringIndexer(
            inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=N_FEATURES, binary=True
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)
    indexer, *scoring_stages = PipelineModel.load(model_path).stages
    scored = PipelineModel(scoring_stages).transform(tokenized)
    return scored.withColumn("chances", vector_to_array("probability")), lit(
        indexer.labels
    )


def _store(
    predictions: DataFrame, is_correct: Column, output_path: str
) -> PredictionResult:
    saved_predictions = write_table(predictions, f"{output_path}/predictions")
    metrics = saved_predictions.filter(col("data_split") == TEST).agg(
        count("*").alias("n_test"), avg(is_correct.cast("int")).alias("accuracy")
    )
    accuracy = write_table(metrics, f"{output_path}/accuracy")
    _log.info("Held-out result in %s: %s", output_path, accuracy.first().asDict())
    return PredictionResult(saved_predictions, accuracy)
