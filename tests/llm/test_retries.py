"""Test operators when tasks fail after processing their input and are retried, as on executor loss."""

import subprocess
import sys
from collections import Counter

from spokemart.llm.annuli import Annuli
from spokemart.llm.corpus import broadcast_with_code, store
from spokemart.llm.packing import pack_pieces
from spokemart.llm.suffix_dedup import remove_duplicate_spans
from spokemart.llm.warc import read_pages, write_archive
from tests.llm.support import collect_multiset, generate_text, table
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_suffix_dedup import (
    brute_force_substring_dedup,
    collect_dedup_results,
)
from tests.test_retries import fail_first_attempt


def test_pieces_are_packed_exactly_once_on_retry(spark):
    pieces = list(enumerate([5, 3] * 50))
    packed_df = pack_pieces(
        fail_first_attempt(table(spark, "n long, length long", pieces).repartition(4)),
        8,
    )
    assert collect_multiset(packed_df, "n", "length") == Counter(pieces)
    assert count_gapless_sequences(packed_df, 8) == 50


def test_all_duplicate_spans_are_removed_on_retry(spark):
    rows = [
        (n, f"{generate_text(n, 10)} {generate_text(n % 5 + 100, 20)}")
        for n in range(40)
    ]
    result_df = remove_duplicate_spans(
        fail_first_attempt(table(spark, "documents", rows).repartition(2))
    )
    assert collect_dedup_results(result_df) == Counter(
        brute_force_substring_dedup(rows, 50)
    )


def test_pages_are_archived_exactly_once_on_retry(spark, tmp_path):
    pages = [
        (n, f"https://site.example/{n}", generate_text(n % 9, 300)) for n in range(30)
    ]
    write_archive(
        fail_first_attempt(table(spark, "pages", pages)), str(tmp_path), min_shards=2
    )
    assert collect_multiset(read_pages(spark, str(tmp_path))) == Counter(pages)


def test_store_writes_to_checkpoint_dir_and_preserves_spark_config(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "5m"})
    (file,) = store(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "5m"


def test_broadcast_deserializes_without_package_installed(spark):
    broadcast = broadcast_with_code(spark, Annuli(1, 2, 3, 4))
    script = "import pickle, sys; sys.modules['spokemart'] = None\n"
    script += "print(pickle.load(open(sys.argv[1], 'rb')).outer)"
    assert (
        int(subprocess.check_output([sys.executable, "-c", script, broadcast._path]))
        == 3
    )
