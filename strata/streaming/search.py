"""Answering search requests continuously as they arrive.

Each micro-batch of requests is answered exactly as a batch search would answer it,
against a corpus fixed for the run. Answers are appended per micro-batch after an
anti-join on ``query_id`` with the answers already written, and progress is
checkpointed, so a restart neither drops nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.search import semantic_search
from strata.session import try_read
from strata.sinks.tables import store


def stream_search(requests: DataFrame, corpus: DataFrame, answers_path: str, checkpoint: str,
                  wait: bool = True, **search_kw):
    """Run semantic search over a stream of requests; returns the streaming query.

    The corpus is stored before the stream starts, so a batch does not prepare it again.
    """
    corpus = store(corpus, "stream_search")

    def process(batch: DataFrame, batch_id: int) -> None:
        existing = try_read(batch.sparkSession, answers_path)
        todo = batch if existing is None else batch.join(
            existing.select("query_id").distinct(), "query_id", "left_anti")
        answers = semantic_search(todo, corpus, **search_kw)
        answers.write.mode("append").parquet(answers_path)

    query = (
        requests.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query
