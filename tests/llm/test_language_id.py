import zlib

import numpy as np
import pytest

from quotelake.llm import queries
from quotelake.llm.byte_network import (
    STRIDE,
    ByteNetwork,
    split_into_windows,
    train_network,
)
from quotelake.llm.language_id import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from quotelake.llm.tables import read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_rows

LANGUAGES = list(SYLLABLES)
LABELLED_DOCS = [
    (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(60)
]
UNUSABLE_DOCS = [
    (60, None, "zz"),
    (61, "12 34", "zz"),
    (62, generate_text(1, 50), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(spark, LABELLED_DOCS + UNUSABLE_DOCS, lang="string"),
        steps=120,
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    expected = dict(
        collect_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    predictions = queries.detect_document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(expected)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == expected[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_gradients_match_finite_differences():
    windows = np.random.default_rng(0).integers(
        256, size=(6, len(split_into_windows(b"")[0]))
    )
    classes = np.arange(6) % 3
    trained = train_network(windows, classes, filters_per_width=2, steps=3, seed=0)
    network = ByteNetwork(*(param.astype(np.float64) for param in trained))

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        max_grad_idx = np.abs(gradient).argmax()
        base_loss = loss()
        weights.flat[max_grad_idx] += 1e-7
        assert (loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_grad_idx], rel=1e-3
        )


@pytest.mark.parametrize("size", [0, 1, STRIDE, STRIDE + 1, 1000])
def test_windows_cover_every_byte(size):
    data = bytes(range(33, 133)) * 10
    assert split_into_windows(data[:size])[:, :STRIDE].tobytes().rstrip() == data[:size]


def test_prediction_uses_full_text(model):
    language, score = model.predict(
        f"{generate_text(1, 3000, 'bb')} {generate_text(2, 9000, 'cc')}".encode()
    )
    assert language == "cc" and 0.6 < score < 0.9


def test_edge_case_rows_get_valid_predictions(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), "SCORE", "lang_pred"
    )
    predictions = identify_language(docs_df, model).collect()
    assert_conflicting_columns_preserved(predictions)
    assert len(predictions) == len(make_edge_case_documents())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert {row.lang_pred for row in predictions if row.doc_id in (4, 5)} == {"aa"}


def test_filter_drops_non_alphabetic_and_evenly_mixed_texts(spark, model):
    segments = (
        generate_text(1, 900, language).encode()[:2000] for language in LANGUAGES
    )
    mixed_text = b" ".join(segments).decode(errors="ignore")
    docs_df = make_documents_df(
        spark,
        [(1, generate_text(9, 50).upper()), (2, mixed_text), (3, "1 2 3"), (4, None)],
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert get_query_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == docs_df.columns and collect_rows(
        filtered_df, "doc_id"
    ) == [(1,)]


def test_filter_drops_unseen_scripts_but_allows_short_quotes(spark, model):
    greek = "καλο μινε συτα " * 20
    han = "山川日月 " * 40
    text_with_quote = (
        f"{generate_text(1, 80)} «καλο μινε» 😀😀😀 {generate_text(2, 80)}"
    )
    docs_df = make_documents_df(
        spark,
        enumerate([greek, han, f"{generate_text(3, 5)} {greek}", text_with_quote]),
    )
    assert model.scripts == {"LATIN", "CYRILLIC"}
    assert collect_rows(filter_by_language_score(docs_df, model), "doc_id") == [(3,)]
    language, score = model.predict(han.encode())
    assert language in model.languages and score == 0


def test_training_ignores_row_order_and_ids(spark, model):
    renumbered = [
        (-doc_id, text, lang) for doc_id, text, lang in reversed(LABELLED_DOCS)
    ]
    retrained_model = train_language_model(
        make_documents_df(spark, renumbered, lang="string"), steps=120
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_learns_language_with_only_duplicate_documents(spark):
    rows = [(n, generate_text(1, 60, "cc"), "cc") for n in range(3000)] + LABELLED_DOCS[
        ::3
    ]
    trained_model = train_language_model(
        make_documents_df(spark, rows, lang="string"), 10, steps=60
    )
    assert trained_model.predict(generate_text(2, 60, "cc").encode())[0] == "cc"


def test_untrained_model_predicts_und_and_keeps_alphabetic_text(spark, model):
    empty_df = make_documents_df(spark, [], lang="string")
    assert identify_language(empty_df, model).collect() == []
    untrained_model = train_language_model(empty_df)
    docs_df = make_documents_df(spark, [(1, "words"), (2, "")])
    assert (
        collect_rows(identify_language(docs_df, untrained_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_rows(
        filter_by_language_score(docs_df, untrained_model), "doc_id"
    ) == [(1,)]
