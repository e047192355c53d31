"""Tests for reading dumps from multiple corpora in a single scan."""

from linkloom.sources.dumps import read_dumps
from tests.builders import collect_rows


def test_assigns_lines_to_every_corpus_with_matching_path(spark, tmp_path):
    file_names = [
        "a/one",
        "a/deep/two",
        "ab/three",
        "é %41/four",
        "five.txt",
        "six.txt",
    ]
    for name in file_names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name, encoding="utf-8")
    corpora = {
        "folder": (f"{tmp_path}/a/", file_names[:2]),
        "nested": (f"{tmp_path}/a/deep", file_names[1:2]),
        "longer name": (f"file://{tmp_path}/ab", file_names[2:3]),
        "encoded": (f"{tmp_path}/é %41", file_names[3:4]),
        "pattern": (f"{tmp_path}/*.txt", file_names[4:]),
        "same pattern": (f"{tmp_path}/*.txt", file_names[4:]),
    }
    lines = read_dumps(spark, {corpus: path for corpus, (path, _) in corpora.items()})
    expected = [
        (corpus, line)
        for corpus, (_, corpus_lines) in corpora.items()
        for line in corpus_lines
    ]
    assert sorted(collect_rows(lines)) == sorted(expected)


def test_returns_no_rows_without_corpora(spark):
    assert collect_rows(read_dumps(spark, {})) == []
