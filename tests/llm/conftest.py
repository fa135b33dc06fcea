import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write synthetic ``documents`` and ``labels`` tables with nulls, duplicates, shared lines and a very long text."""
    common_line = "This Line is in many documents, é"
    rare_line = "this line is in only two documents"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, 40)}\n\t{common_line} \r\nshort line\n{generate_text(n + 50, 5)}"
            for n in range(12)
        ),
        f"{common_line.replace('This', 'THIS')}\n{rare_line}\n{rare_line}\n{common_line}",
        f"{common_line}\n{common_line}\n",
        f"{rare_line}\n{common_line.replace('é', 'É')}",
        *["é" * 19 + "\n" + "é" * 20] * 3,
        *[generate_text(90, 60)] * 3,
        "# a | b $ a | b $ a | b $ <a> & 100% *\n \n \nx\nx\nx \n",
        "to be or not to be or not to " + generate_text(91, 31),
        "to be or not to be or not to " + generate_text(92, 36),
        "\n".join(generate_text(n % 700, 30) for n in range(900)),
    ]
    ids = list(range(len(texts)))
    tmp_dir = tmp_path_factory.mktemp("corpus")
    documents = {
        "doc_id": ids,
        "text": texts,
        "lang": [("en", "fr", None)[n % 3] for n in ids],
        "source": [("a", "B", "é", "", None)[n % 5] for n in ids],
        "n_chars": [text and len(text) or None for text in texts],
        "score": ["clashes"] * len(ids),
    }
    quality = [int(len(text or "") > 20) for text in texts]
    labels = {"doc_id": ids, "quality": quality, "toxic": [0] * (len(ids) - 1) + [None]}
    for name, columns in (("documents", documents), ("labels", labels)):
        pq.write_table(pa.table(columns), tmp_dir / f"{name}.parquet")
    return str(tmp_dir)


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
