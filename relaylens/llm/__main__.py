"""Apply one corpus query to the documents of a data folder, and store its result as Parquet."""

import argparse

from relaylens.llm import queries
from relaylens.plans.lineage import scratch_scope
from relaylens.session import build_session
from relaylens.sources.tables import write_table


def main() -> None:
    queries_by_name = {query.__name__: query for query in queries.ALL_QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m relaylens.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, and labels.parquet for scores"
    )
    parser.add_argument("out_dir", help="gets the table 'result'")
    args = parser.parse_args()
    with build_session() as spark, scratch_scope():
        result = queries_by_name[args.query](spark, args.data_dir)
        write_table(result, f"{args.out_dir}/result").show()


if __name__ == "__main__":
    main()
