"""Check that the README's corpus example runs as written."""

import re

from tests.test_readme import README


def test_readme_example_produces_documents(spark, corpus, tmp_path):
    (example,) = re.findall(r"```py\n(.*?)```", README, re.DOTALL)
    namespace = {
        "spark": spark,
        "root": tmp_path,
        "docs": spark.read.parquet(f"{corpus}/documents.parquet"),
    }
    exec(example, namespace)
    assert (
        namespace["mix"].columns == namespace["docs"].columns
        and not namespace["mix"].isEmpty()
    )
