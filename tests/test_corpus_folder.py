"""Ingest from a folder on disk: every file is listed, and each one's outcome is reported."""

import os

from reportpulse.plans.folder_sync import sync_corpus_folder
from reportpulse.sources import folder as FD
from reportpulse.sources.outputs import REJECTS_SCHEMA, STORE_MANIFEST_SCHEMA

# Made-up report files: their name below the corpus folder and their bytes.
FILES = {
    "norte/2016/_oculto.txt": b"Las ventas suben.",
    "norte/2016/.punto.TXT": b"Los tipos bajan.",
    "norte/2016/vacio.txt": b"",
    "norte/2016/a\xc3\xb1o 50%+1.txt".encode("latin-1").decode("utf-8"): b"Buen a\xc3\xb1o.",
    "norte/2016/doble.txt": b"Primero.",
    "norte/2016/doble.TXT": b"Segundo.",
    "norte/2016/roto.docx": b"no es un paquete",
    "norte/2016/datos.gz.txt": b"Texto plano.",
    "norte/2016/foto.png": b"x",
    "suelto.txt": b"Sin carpeta.",
}


def write_files(root):
    for name, data in FILES.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)


def outcomes(df):
    return {r["path"]: (r["length"], r["outcome"]) for r in df.collect()}


def test_every_file_has_an_outcome_and_a_second_run_knows_the_stored(spark, small, scratch_dir):
    root, out = os.path.join(scratch_dir, "informes"), os.path.join(scratch_dir, "out")
    write_files(root)
    first = outcomes(sync_corpus_folder(spark, small, root + "/", out))
    expected = {name: "stored" for name in FILES if not name.endswith(".png")}
    expected |= {"norte/2016/vacio.txt": "failed", "norte/2016/roto.docx": "failed",
                 "norte/2016/doble.txt": "duplicate"}
    assert first == {name: (len(FILES[name]), outcome) for name, outcome in expected.items()}
    rejects = spark.read.schema(REJECTS_SCHEMA).parquet(f"{out}/rejects").collect()
    assert {os.path.basename(r["path"]) for r in rejects} == {"vacio.txt", "roto.docx"}
    stored = list(expected.values()).count("stored")
    assert spark.read.schema(STORE_MANIFEST_SCHEMA).parquet(f"{out}/manifest").count() == stored
    texts = {r["text"] for r in spark.read.parquet(f"{out}/store").collect()}
    assert {"Buen año.", "Primero.", "Segundo.", "Texto plano."} & texts == {"Buen año.", "Segundo.", "Texto plano."}

    second = outcomes(sync_corpus_folder(spark, small, root, out))
    assert {name: outcome for name, (_, outcome) in second.items()} == {
        name: "failed" if outcome == "failed" else "known" for name, outcome in expected.items()}
    assert spark.read.schema(STORE_MANIFEST_SCHEMA).parquet(f"{out}/manifest").count() == stored
    for name, data in FILES.items():
        with open(os.path.join(root, name), "rb") as source:
            assert source.read() == data


def test_sub_folders_are_listed_side_by_side(scratch_dir, monkeypatch):
    for year in range(6):
        os.makedirs(f"{scratch_dir}/firma/{year}/anexos")
        open(f"{scratch_dir}/firma/{year}/anexos/{year}.txt", "w").close()
    for tasks in (1, 4, 256):
        monkeypatch.setattr(FD, "LISTING_TASKS", tasks)
        reader = FD.CorpusFolderReader(scratch_dir)
        found = [p for part in reader.partitions() for batch in reader.read(part)
                 for p in batch.column("path").to_pylist()]
        assert sorted(found) == [f"{scratch_dir}/firma/{y}/anexos/{y}.txt" for y in range(6)]


def test_an_empty_folder_has_no_files(spark, small, scratch_dir):
    os.makedirs(f"{scratch_dir}/informes")
    assert outcomes(sync_corpus_folder(spark, small, f"{scratch_dir}/informes", f"{scratch_dir}/out")) == {}
