"""Posts that are held for want of a place, and won back."""

from collections import Counter, defaultdict

from postlane.plans import places
from postlane.schemas import STATUS
from tests import brute


def usual(statuses):
    """Each author's country with the most distinct statuses, the first by name among equals."""
    ids = defaultdict(set)
    for s in statuses:
        if s["user"]["id"] is not None and s["place"] and s["place"]["country"] is not None:
            ids[s["user"]["id"], s["place"]["country"]].add(s["id"])
    best = {}
    for (author, country), found in sorted(ids.items(), key=lambda x: (-len(x[1]), x[0][1].encode())):
        best.setdefault(author, country)
    return best


def expected_posts(folder):
    """Won-back posts, and the ids of the statuses that stay held."""
    statuses, terms, boxes = brute.rows(folder, "statuses"), brute.active_terms(folder), brute.active_boxes(folder)
    held, country = [s for s in statuses if s["place"] is None and brute.matched(s, terms, boxes)], usual(statuses)
    posts = [brute.flatten({**s, "place": {"country": country[s["user"]["id"]]}}) for s in held if s["user"]["id"] in country]
    return Counter(posts), Counter(s["id"] for s in held if s["user"]["id"] not in country)


def test_posts_get_their_authors_usual_country(spark, any_dir):
    found = Counter(map(tuple, places.recover_posts_without_place(spark, any_dir).collect()))
    assert found == expected_posts(any_dir)[0] and found


def test_ties_and_authors_without_a_country(spark):
    """Made-up statuses: equal counts go to the first name, repeated deliveries count once."""
    made = [(1, 10, "Peru"), (1, 10, "Peru"), (2, 10, "Chile"), (3, 11, None), (4, None, "Peru"), (5, 12, "chile"), (6, 12, "Peru")]
    rows = spark.createDataFrame([(i, (u,), (c,)) for i, u, c in made], "id long, user struct<id:long>, place struct<country:string>")
    assert sorted(map(tuple, places.usual_countries(rows).collect())) == [(10, "Chile"), (12, "Peru")]
