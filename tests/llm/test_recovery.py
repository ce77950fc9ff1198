"""Tests that results are unchanged when shuffle files are lost mid-stage, as on executor failure."""

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest

from tablekeep.llm.jaccard import jaccard_join
from tablekeep.llm.lines import repeated_line_runs
from tablekeep.llm.packing import pack_documents
from tablekeep.llm.queries import TOKENIZER_FILE
from tablekeep.llm.substrings import remove_repeated_substrings
from tablekeep.llm.token_files import read_token_files, write_token_files
from tablekeep.session import task_slots
from tablekeep.sources.scratch import materialize, create_scratch_folder
from tests.llm.samples import make_corpus_df, apply_random_edits, generate_text


@contextmanager
def losing_shuffle_files(spark):
    """Unregister one map output per shuffle when only some of its reduce tasks have started.

    Yields the set of stage ids that Spark had to retry.
    """
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffles = env.mapOutputTracker().shuffleStatuses()
    executor = env.blockManager().shuffleServerId()
    tracker = spark.sparkContext.statusTracker()
    retried_stage_ids = set()
    stop_event = threading.Event()

    def iter_completed_shuffles(exclude):
        for shuffle_id in (
            set(map(int, shuffles.keys().mkString(" ").split())) - exclude
        ):
            status_option = shuffles.get(shuffle_id)
            if (
                status_option.isDefined()
                and status_option.get().findMissingPartitions().isEmpty()
            ):
                yield shuffle_id, status_option.get()

    def remove_map_outputs(excluded_ids):
        while not stop_event.wait(0.005):
            stages = list(
                filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            if any(s.numActiveTasks and s.numTasks > task_slots(spark) for s in stages):
                for shuffle_id, shuffle_status in iter_completed_shuffles(
                    exclude=excluded_ids
                ):
                    shuffle_status.removeMapOutput(0, executor)
                    excluded_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            remove_map_outputs, set(map(int, shuffles.keys().mkString(" ").split()))
        )
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
            future.result()


def token_files(docs):
    path = create_scratch_folder(docs.sparkSession, "tokens").path
    write_token_files(docs, path, TOKENIZER_FILE, end_id=0)
    return read_token_files(docs.sparkSession, path)


@pytest.fixture(scope="module")
def docs(frame):
    rng = random.Random(1)
    texts = ["\n".join(generate_text(rng, 30) for _ in range(3)) for _ in range(40)]
    rows = [(i, apply_random_edits(rng, rng.choice(texts), i % 2)) for i in range(300)]
    return materialize(make_corpus_df(frame, rows))


@pytest.mark.parametrize(
    "operator",
    [
        token_files,
        pytest.param(
            partial(pack_documents, tokenizer_path=TOKENIZER_FILE, end_id=1),
            id="packing",
        ),
        remove_repeated_substrings,
        jaccard_join,
        repeated_line_runs,
    ],
)
def test_stage_retries_produce_identical_rows(spark, docs, set_conf, operator):
    expected = sorted(operator(docs).collect())
    set_conf("spark.sql.shuffle.partitions", str(task_slots(spark) + 4))
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_files(spark) as retried_stage_ids:
        actual = sorted(operator(docs).collect())
    assert retried_stage_ids
    assert actual == expected
