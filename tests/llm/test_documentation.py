"""Test that the README example runs. The password in the test data is fake."""

import os
import re
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from lakeward import llm
from lakeward.llm.packing import DEFAULT_TOKENIZER
from tests.llm.corpora import documents, generate_text


def test_readme_example_deduplicates_redacts_and_packs(spark, tmp_path):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    text = f"{generate_text(1, 30)} password=made-up-1"
    docs = documents(spark, [(1, text), (2, text), (3, "too short")])
    exec(
        example,
        {"docs": docs, "tokenizer_path": path, "output": str(tmp_path / "sequences")},
    )
    (sequence,) = spark.read.parquet(str(tmp_path / "sequences")).collect()
    ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens - 1]
    assert (
        Tokenizer.from_file(path).decode(ids.tolist())
        == f"{generate_text(1, 30)} password=[SECRET]"
    )
