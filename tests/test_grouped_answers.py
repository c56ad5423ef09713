"""Answers to a keyword that is asked often and labels many pages stay grouped until they are listed."""
from termweave.operators import search


def _made_up(spark):
    """Made-up requests and labels for the tests: 300 requests for a word that labels 200 pages, some rows twice."""
    requests = spark.range(300).selectExpr("id AS request_id", "timestamp'2024-05-01 10:00:00' AS ts", "'tea' AS query")
    labels = spark.range(200).selectExpr("id AS doc_id", "'tea' AS term", "concat('Page ', id) AS title")
    return requests.unionByName(requests.limit(9)), labels.unionByName(labels.limit(9))


def test_few_groups_hold_all_answers(spark, monkeypatch):
    monkeypatch.setattr(search, "GROUP", 100)
    requests, labels = _made_up(spark)
    groups = search.grouped_answers(requests, labels, ("title",))
    assert 4 < groups.count() <= 12
    answers = search.listed_answers(groups)
    assert answers.columns == ["request_id", "query", "doc_id", "title"]
    assert answers.count() == answers.distinct().count() == 300 * 200
    assert answers.where("title = concat('Page ', doc_id)").count() == 300 * 200


def test_the_same_pages_follow_for_each_request(spark, monkeypatch):
    monkeypatch.setattr(search, "RUN", 10)
    rows = search.listed_answers(search.grouped_answers(*_made_up(spark))).collect()
    runs = [[r["doc_id"] for r in rows[at : at + 10]] for at in range(0, len(rows), 10)]
    assert len(rows) == 300 * 200 and all(len({r["request_id"] for r in rows[at : at + 10]}) == 1 for at in range(0, len(rows), 10))
    assert runs[:300] == [runs[0]] * 300
