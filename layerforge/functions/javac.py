"""Building the Java helpers beside the library against the running Spark.

``javac`` compiles a package's sources once per source version into a jar, on
the class path of the session's own JVM, so it works however PySpark was
installed or imported. ``ADD JAR`` then ships the jar to the executors.
"""

from __future__ import annotations

import glob
import hashlib
import os
import shutil
import subprocess
import tempfile
import zipfile

from pyspark.sql import SparkSession


def _sources(folder: str) -> list[str]:
    found = sorted(glob.glob(os.path.join(folder, "**", "*.java"), recursive=True))
    if not found:
        raise FileNotFoundError(f"no Java sources under {folder}")
    return found


def _version(sources: list[str]) -> str:
    h = hashlib.sha256()
    for path in sources:
        with open(path, "rb") as fh:
            h.update(fh.read())
    return h.hexdigest()[:16]


def jvm_class_path(spark: SparkSession) -> str:
    """The class path the session's JVM was started with (Spark's own jars)."""
    return spark.sparkContext._jvm.java.lang.System.getProperty("java.class.path")


def _cache_dir() -> str:
    home = os.path.join(os.path.expanduser("~"), ".cache", "layerforge")
    try:
        os.makedirs(home, exist_ok=True)
        if os.access(home, os.W_OK):
            return home
    except OSError:
        pass
    return tempfile.mkdtemp(prefix="layerforge-jars-")


def build_jar(spark: SparkSession, folder: str, name: str, cache_dir: str | None = None) -> str:
    """Compile the Java sources under ``folder`` into ``name-<version>.jar``; returns its path."""
    sources = _sources(folder)
    cache_dir = cache_dir or _cache_dir()
    target = os.path.join(cache_dir, f"{name}-{_version(sources)}.jar")
    if os.path.exists(target):
        return target
    work = tempfile.mkdtemp(prefix=f"{name}-javac-", dir=cache_dir)
    try:
        classes = os.path.join(work, "classes")
        os.makedirs(classes)
        done = subprocess.run(
            ["javac", "-nowarn", "-encoding", "UTF-8", "--release", "17", "-cp", jvm_class_path(spark), "-d", classes, *sources],
            capture_output=True,
            text=True,
        )
        if done.returncode:
            raise RuntimeError(f"javac could not compile {folder}:\n{done.stderr[-4000:]}")
        staged = os.path.join(work, "helpers.jar")
        with zipfile.ZipFile(staged, "w", zipfile.ZIP_DEFLATED) as jar:
            jar.writestr("META-INF/MANIFEST.MF", "Manifest-Version: 1.0\n")
            for root, _, files in os.walk(classes):
                for file in files:
                    full = os.path.join(root, file)
                    jar.write(full, os.path.relpath(full, classes))
        os.replace(staged, target)
    finally:
        shutil.rmtree(work, ignore_errors=True)
    return target
