"""Fixtures that provide directories of corpus tables."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def corpus_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    if request.param == "empty":
        return corpora.write(tmp_path_factory.mktemp("no_corpus"), [])
    labels = [
        (doc_id, int(doc_id % 7 > 0), int(doc_id % 7 == 0)) for doc_id in range(-7, 45)
    ]
    labels += [(None, 1, 1), (5, None, None), (6, 0, 1), (6, 0, 1), (900, 2, 2)]
    return corpora.write(
        tmp_path_factory.mktemp("awkward_corpus"),
        corpora.generate_edge_case_rows(),
        labels,
    )
