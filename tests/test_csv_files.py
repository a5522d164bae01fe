"""CSV files of one folder with different headers. The files are made up for the test."""

from tagtally.sources.csv_files import ingest_csv_catalogue


def test_each_file_is_bound_by_its_own_header(spark, scratch):
    files = {"full part.csv": 'MAL_ID,Name,Score,Genres\n1,"One, ""first""",8.5,"Drama, Action"\nMAL_ID,Name,Score,Genres\n4,Four,7,\n',
             "reordered.csv": "Name,Score,MAL_ID\nTwo,6.5,2\n", "short.csv": "MAL_ID,Name\n3,Three\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    rows = {r.item_id: (r.name, r.score and float(r.score)) for r in ingest_csv_catalogue(spark, scratch).collect()}
    assert rows == {1: ('One, "first"', 8.5), 2: ("Two", 6.5), 3: ("Three", None), 4: ("Four", 7.0)}
