import gzip
from dataclasses import replace
from pathlib import Path

import pytest
from pyarrow import fs

from tests.building import (
    TERMS_SCHEMA,
    make_documents_df,
    collect_term_masses,
    write_files,
)
from tests.comparing import get_shuffled_columns, read_table_rows
from topicloom.lda.inference import fold_in
from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import LdaSettings
from topicloom.lda.training import fold_in_documents
from topicloom.operators.analysis import explode_lines
from topicloom.operators.vocabulary import build_vocabulary
from topicloom.queries import outputs, scoring
from topicloom.runtime.batches import create_local_dataframe
from topicloom.runtime.versions import (
    MANIFEST,
    VersionedFolder,
    read_current_table,
    publish_table,
)
from topicloom.sources import folders, listing
from topicloom.sources.count_matrix import (
    validate_lines,
    export_count_matrix,
    scan_count_matrix,
)
from topicloom.sources.tables import LEGACY_MODEL, Tables
from topicloom.sources.text_files import read_lines, read_ordered_lines, scan_lines
from topicloom.sources.word_lists import read_word_files


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def read_part_files(folder):
    return "".join(
        part.read_text("utf-8") for part in sorted(to_local_path(folder).glob("part-*"))
    )


def decoded(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return None


@pytest.fixture
def odd_files(odd_dir):
    return {
        row["path"]: row["content"] for row in read_table_rows(odd_dir, "raw_files")
    }


def test_scan_reads_all_files_and_quarantines_invalid_utf8(spark, odd_files, tmp_path):
    folder = write_files(tmp_path / "my corpus%20", odd_files)
    quarantine_path = str(tmp_path / "bad")
    scanned_df = folders.scan_corpus(spark, folder, quarantine_path)
    assert sorted(scanned_df.collect()) == sorted(
        (
            path,
            len(content),
            "not_utf8" if decoded(content) is None else "ok",
            decoded(content),
        )
        for path, content in odd_files.items()
    )
    assert {
        row.path: row.content
        for row in read_current_table(spark, quarantine_path).collect()
    } == {
        path: content for path, content in odd_files.items() if path.startswith("bad/")
    }
    lines_df = explode_lines(
        scanned_df.filter("path IN ('top.txt', 'a b/empty')").select("text")
    )
    assert sorted(lines_df.collect()) == [
        (1, "数据库"),
        (2, "分析"),
        (3, ""),
        (4, "市场"),
    ]


def test_manifest_lists_all_files_in_wide_and_deep_trees(spark, tmp_path):
    paths = [
        "top",
        "d/" * 70 + "deep",
        *(f"wide/{i}/{j}/f" for i in range(80) for j in "ab"),
    ]
    paths += [f"crowded/{i}{suffix}" for i in range(800) for suffix in (".txt", "/f")]
    folder = write_files(tmp_path, dict.fromkeys(paths, b"xy"))
    (tmp_path / "empty").mkdir()
    assert sorted(folders.corpus_manifest(spark, folder).collect()) == sorted(
        (path, path.rpartition("/")[0], path.rpartition("/")[2], path.count("/"), 2)
        for path in paths
    )
    assert folders.scan_corpus(spark, str(tmp_path / "empty")).collect() == []


def test_unmounted_store_is_read_through_arrow_filesystem(
    spark, odd_files, tmp_path, monkeypatch
):
    folder = write_files(tmp_path / "bucket", odd_files)
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    for module in (folders, listing):
        monkeypatch.setattr(
            module, "open_location", {f"file:{folder}": (filesystem, "bucket")}.get
        )
    files = folders.read_files(spark, folder).collect()
    assert {file.path: file.content for file in files} == odd_files


def test_line_numbers_are_preserved_across_splits(spark, configured, tmp_path):
    lines = {
        name: [f"{name} {i}" * (i % 3) for i in range(1, 300)] for name in ("a", "b/c")
    }
    folder = write_files(
        tmp_path,
        {name: "\r\n".join(file_lines).encode() for name, file_lines in lines.items()},
    )
    with configured({"spark.sql.files.maxPartitionBytes": "500"}):
        per_file_rows = sorted(read_lines(spark, folder).collect())
        global_rows = sorted(read_ordered_lines(spark, folder).collect())
    assert [row[1:] for row in per_file_rows] == [
        *enumerate(lines["a"], 1),
        *enumerate(lines["b/c"], 1),
    ]
    assert global_rows == list(enumerate(lines["a"] + lines["b/c"], 1))


@pytest.mark.parametrize("split_bytes", ["1", "7"])
def test_mixed_line_endings_are_handled_across_split_boundaries(
    spark, configured, tmp_path, split_bytes
):
    text = "\ufeffa\r\n\r\r\n中文 and a long line\rb\n\n\r"
    # The second file deliberately has invalid UTF-8 in its last line.
    folder = write_files(
        tmp_path, {"text": text.encode(), "cut": b"fine\nfine\nfine\n\xe4"}
    )
    with configured({"spark.sql.files.maxPartitionBytes": split_bytes}):
        actual = sorted(scan_lines(spark, folder).collect())
    assert actual == [
        ("text", line_no, line) for line_no, line in enumerate(text.splitlines(), 1)
    ]


def test_matrix_files_and_table_get_same_doc_ids_for_any_file_name(spark, tmp_path):
    names = ["_a", ".b", "a b.txt", "a!.txt", "a%20b.txt", "数据/_c", "z.gz"]
    rows = [
        (name, n, "bad" if n % 9 == 0 else f"{n} 1")
        for name in names
        for n in range(1, 140)
    ]
    content = "\n".join(line for _, _, line in rows[:139]).encode("utf-8-sig")
    folder = write_files(
        tmp_path, dict.fromkeys(names, content) | {"z.gz": gzip.compress(content)}
    )
    lines_df = create_local_dataframe(
        spark, rows, "file_name string, line_no bigint, line string"
    )
    from_files, from_table = map(
        scan_count_matrix, (read_lines(spark, folder), lines_df)
    )
    assert "line" not in get_shuffled_columns(from_table)
    assert "RLIKE" not in from_table._jdf.queryExecution().optimizedPlan().toString()
    scanned_rows = sorted(from_files.collect())
    assert scanned_rows == sorted(from_table.collect())
    assert [row.doc_id for row in scanned_rows if row.status == "ok"] == list(
        range(7 * 124)
    )


def test_listed_files_are_read_in_path_order_without_shuffling_content(spark, tmp_path):
    contents = {f"{n % 7}/{n}": b"x" * n for n in range(60)}
    folder = write_files(tmp_path, contents)
    paths = sorted(contents)[5:]
    listing_df = create_local_dataframe(
        spark, [(p, len(contents[p])) for p in paths[::-1]], "path string, n_bytes long"
    )
    files_df = folders.read_files(
        spark, folders.Folder(folder, listing=listing_df), in_order=True
    )
    assert "content" not in get_shuffled_columns(files_df)
    assert [(row.path, row.content) for row in files_df.collect()] == [
        (p, contents[p]) for p in paths
    ]


def test_read_word_files_includes_hidden_files_and_raises_on_missing(spark, tmp_path):
    write_files(
        tmp_path,
        {"_b.txt": b"named", "more/.c": b"listed\nnamed", "more/_b.txt": b"named"},
    )
    lexicon = read_word_files(
        spark, {"stop": [f"{tmp_path}/_b.txt", f"{tmp_path}/more"]}
    )
    assert sorted(lexicon.summary().collect()) == [
        ("stop", "listed", 1, 1),
        ("stop", "named", 3, 3),
    ]
    with pytest.raises(FileNotFoundError):
        read_word_files(spark, {"stop": [f"{tmp_path}/absent"]})


def test_word_lists_from_text_files(spark, tmp_path):
    write_files(
        tmp_path,
        {"one": b"The \r\n\nthe\n", "two": b"\tTHE\nof", "three": "数据".encode()},
    )
    paths = {
        "stop": [f"{tmp_path}/one", f"{tmp_path}/two"],
        "main": [f"{tmp_path}/three"],
    }
    assert sorted(read_word_files(spark, paths).summary().collect()) == [
        ("main", "数据", 1, 1),
        ("stop", "of", 1, 1),
        ("stop", "the", 3, 2),
    ]
    assert read_word_files(spark, {}).words("main").words == []


@pytest.mark.parametrize(
    ("lines", "statuses"),
    [
        (["1 2 3", "1 2"], ["bad_width", "ok"]),
        (["prose", None], ["bad_cell", "blank"]),
        (["1.5e3 " * 100_000], ["ok"]),
    ],
    ids=["a tie goes to the smaller width", "no good line", "a very wide line"],
)
def test_matrix_line_status(spark, lines, statuses):
    validated_df = validate_lines(
        create_local_dataframe(spark, enumerate(lines), "line_no bigint, line string")
    )
    assert [row.status for row in sorted(validated_df.collect())] == statuses


def test_count_matrix_export_round_trips(spark, tmp_path):
    documents = make_documents_df(spark, [["b", "a", "b"], None, ["c", "b"]])
    folder = export_count_matrix(documents, build_vocabulary(documents), str(tmp_path))
    assert read_part_files(folder) == "2 1 0\n0 0 0\n1 0 1\n"
    scanned_df = scan_count_matrix(read_lines(spark, folder)).select("doc_id", "counts")
    assert sorted(scanned_df.collect()) == [
        (0, [2, 1, 0]),
        (1, [0, 0, 0]),
        (2, [1, 0, 1]),
    ]
    columns_df = VersionedFolder(spark, str(tmp_path)).current().table("columns")
    assert sorted(columns_df.collect()) == [(0, "b"), (1, "a"), (2, "c")]


def test_write_doc_topics_preserves_precision(spark, odd_dir):
    written_df = outputs.write_doc_topics(spark, odd_dir)
    full_df = written_df.filter("format = 'full' AND position = topic + 1").drop(
        "format", "position"
    )
    top_df = written_df.filter("format = 'top'").drop("format")
    assert sorted(full_df.collect()) == sorted(
        scoring.doc_topics(spark, odd_dir).collect()
    )
    assert sorted(top_df.collect()) == sorted(
        scoring.top_topics_per_doc(spark, odd_dir).collect()
    )


def test_save_model_fully_overwrites_previous_model(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    path = str(tmp_path)
    documents = tables.token_lists()
    model = replace(tables.model(), notes={"log_prior": -1.5})
    save_model(
        fold_in_documents(tables.model(LEGACY_MODEL), documents), path, full=True
    )
    save_model(model, path)

    loaded = load_model(spark, path)
    assert (loaded.settings, loaded.notes, loaded.documents) == (
        model.settings,
        model.notes,
        None,
    )
    assert collect_term_masses(loaded)[0] == collect_term_masses(model)[0]
    expected, actual = (
        sorted(fold_in(documents, m).collect()) for m in (model, loaded)
    )
    assert actual == expected
    assert [entry.name for entry in (tmp_path / "model").iterdir()] == ["v000002"]


@pytest.mark.parametrize("lost", [MANIFEST, "terms/part-00001*", "terms"])
def test_incomplete_model_is_rejected(spark, odd_dir, tmp_path, lost):
    model = Tables(spark, odd_dir).model()
    save_model(replace(model, terms=model.terms.repartition(2)), str(tmp_path))
    (path_to_remove,) = (tmp_path / "model" / "v000001").glob(lost)
    path_to_remove.rename(tmp_path / "mislaid")
    with pytest.raises(ModelError):
        load_model(spark, str(tmp_path))


def test_missing_model_is_rejected(spark, odd_dir, tmp_path):
    with pytest.raises(ModelError):
        load_model(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ModelError):
        Tables(spark, odd_dir).model("unheard of")


@pytest.mark.parametrize(
    "second",
    [
        (2, "b", [1.0, 1.0]),
        (0, "b", [1.0, 1.0]),
        (1, "a", [1.0, 1.0]),
        (1, None, [1.0, 1.0]),
        (1, "b", [1.0]),
        (1, "b", None),
        (1, "b", [1.0, -1.0]),
        (1, "b", [1.0, None]),
        (1, "b", [1.0, float("nan")]),
    ],
)
def test_model_with_invalid_term_rows_is_rejected(spark, second):
    terms = create_local_dataframe(spark, [(0, "a", [1.0, 1.0]), second], TERMS_SCHEMA)
    with pytest.raises(ModelError):
        TopicModel.from_terms(LdaSettings(k=2), terms)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path)
    publish_table(spark.range(3), path)
    with pytest.raises(RuntimeError), VersionedFolder(spark, path).publish() as version:
        version.write_table(spark.range(5))
        raise RuntimeError("stopped before the end")
    assert read_current_table(spark, path).count() == 3
    assert (
        publish_table(spark.range(7), path).count()
        == read_current_table(spark, path).count()
        == 7
    )


def test_publish_preserves_files_from_other_runs(spark, tmp_path):
    other_run_files = {
        f"v000004/{MANIFEST}": b'{"info": {}, "schemas": {}}',
        "notes.txt": b"keep",
    }
    path = write_files(tmp_path, other_run_files)
    for size in (1, 2):
        publish_table(spark.range(size), path)
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "notes.txt",
        "v000004",
        "v000006",
    ]


def test_writer_lists_folder_only_once(spark, tmp_path, monkeypatch):
    folder = VersionedFolder(spark, str(tmp_path))
    for batch in range(3):
        with folder.publish(keep_earlier=True, batch=batch):
            monkeypatch.setattr("topicloom.runtime.files.FileSystem.names", None)
        assert folder.current().info == {"batch": batch}
    monkeypatch.undo()
    with VersionedFolder(spark, str(tmp_path)).publish(keep_earlier=True):
        pass
    assert [version.number for version in folder.versions()] == [4, 3, 2, 1]
