"""Tests for the pet and nutrition feed loads. All documents, including malformed ones, are synthetic."""

import itertools
import json
import math
import sys
from datetime import datetime
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from pyspark.sql import functions as F

from millrace.plans.feeds import nutrition, pets
from millrace.plans.feeds.all_feeds import load_all_feeds
from millrace.queries import feeds, steps
from millrace.sources import nutrition_xml
from millrace.sources.inputs import read_source
from millrace.sources.nutrition_xml import NUTRIENTS
from millrace.tables import DAILY_VALUES, FOODS, PETS
from tests.awkward_data import NUTRITION_XML, NUTRITION_EDITS
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, create_df, collect_rows, table_rows


class ReferenceNutritionFeed:
    """Reference implementation that builds the four nutrition tables file by file with a DOM parser."""

    def __init__(self, folder):
        self.verdicts = []
        self.stated = []
        self.foods = []
        self.nutrients = []
        self.micros = []
        file_rows = table_rows(folder, "nutrition_files")
        for file in sorted(
            file_rows, key=lambda file: (file["fetched_at"], file["file_id"])
        ):
            self.verdicts.append(
                (file["file_id"], *self.load(file["file_id"], file["body"]))
            )
        self.daily = {nutrient: (value, unit) for nutrient, value, unit in self.stated}
        self.amounts = group_by_key(
            (food_id, value) for food_id, _, value in self.nutrients
        )

    def load(self, file_id, body):
        stage, foods = "malformed", None
        try:
            root = self.only(minidom.parseString(body or ""), "nutrition")
            stage, foods = "daily_values", [
                e for e in self.children(root) if e.tagName == "food"
            ]
            daily_values = [
                (
                    e.tagName.replace("-", "_"),
                    self.number(e),
                    e.attributes["units"].value,
                )
                for e in self.open_set(root, "daily-values")
            ]
            stage = "food"
            labels = [self.label(food) for food in foods]
            amounts = [
                [self.number(self.only(f, n.replace("_", "-"))) for n in NUTRIENTS]
                for f in foods
            ]
            if not foods:
                raise ValueError
            self.stated += daily_values
            stage = "micros"
            micronutrients = [
                [
                    (kind, element.tagName, self.number(element))
                    for kind in ("vitamin", "mineral")
                    for element in self.open_set(food, f"{kind}s")
                ]
                for food in foods
            ]
        except (ExpatError, KeyError, ValueError):
            return stage, None if foods is None else len(foods)
        for position, label in enumerate(labels):
            food_id = len(self.foods) + 1
            self.foods.append((food_id, *label, file_id, position + 1))
            self.nutrients += [
                (food_id, *pair) for pair in zip(NUTRIENTS, amounts[position])
            ]
            self.micros += [
                (food_id, *micronutrient) for micronutrient in micronutrients[position]
            ]
        return None, len(foods)

    def label(self, food):
        serving = self.only(food, "serving")
        manufacturers = food.getElementsByTagName("mfr")
        calories = [
            int(self.only(food, "calories").attributes[n].value)
            for n in ("total", "fat")
        ]
        if not all(-(2**31) <= number < 2**31 for number in calories):
            raise ValueError
        return (
            self.text(self.only(food, "name")) or None,
            (self.text(manufacturers[0]) or None) if manufacturers else None,
            self.number(serving),
            serving.getAttribute("units") if serving.hasAttribute("units") else None,
            *calories,
        )

    def children(self, parent):
        return [
            node for node in parent.childNodes if node.nodeType == node.ELEMENT_NODE
        ]

    def only(self, parent, tag):
        (element,) = [child for child in self.children(parent) if child.tagName == tag]
        return element

    def open_set(self, parent, tag):
        group = self.only(parent, tag)
        if not self.children(group):
            raise ValueError
        return [self.only(group, child.tagName) for child in self.children(group)]

    def text(self, element):
        text_node_types = (element.TEXT_NODE, element.CDATA_SECTION_NODE)
        return "".join(
            node.data for node in element.childNodes if node.nodeType in text_node_types
        ).strip()

    def number(self, element):
        if not math.isfinite(number := float(self.text(element))):
            raise ValueError
        return number


@pytest.fixture
def feed(data_dir):
    return worked_out(data_dir)


@cache
def worked_out(folder):
    return ReferenceNutritionFeed(folder)


def files(spark, *bodies):
    return create_df(
        spark, "pet_files", [(n, datetime(2026, 1, 1), b) for n, b in enumerate(bodies)]
    )


def test_pet_load_preserves_numeric_literals(spark, warehouse):
    foods = f'[1e400,1.50,{"9" * 50},"2.50",{{"grams":-1E-400}},7]'
    body = f'{{"pets": [{{"name": 1.10, "species": [2e0], "favFoods": {foods}}}, {{"favFoods": 1e400}}]}}'
    warehouse.run(
        pets.load_pets, files(spark, body, '{"pets": [{"birthYear": 2019.0}]}')
    )
    assert_same_rows(
        warehouse.read(PETS).select("name", "species", "favfoods"),
        [("1.10", "[2e0]", foods), (None, None, "1e400")],
    )
    assert collect_rows(warehouse.read(pets.PETS_QUARANTINE).select("reason")) == [
        ("bad_birth_year",)
    ]


def test_non_utf8_pet_file_is_quarantined_unchanged(spark, warehouse, tmp_path):
    content = '{"pets": [{"name": "Chloé"}]}'.encode("latin-1")
    (tmp_path / "pet_files").mkdir()
    (tmp_path / "pet_files" / "1.json").write_bytes(content)
    warehouse.run(pets.load_pets, read_source(spark, str(tmp_path), "pet_files"))
    quarantined_df = warehouse.read(pets.PETS_QUARANTINE).selectExpr(
        "reason", "binary(body)"
    )
    assert collect_rows(quarantined_df) == [("not_utf8", content)]
    assert warehouse.read(PETS).isEmpty()


def test_valid_files_explode_to_one_row_per_pet(spark, data_dir):
    scanned_df = steps.scan_json(spark, data_dir).filter(
        "reason is null and pet_count > 0"
    )
    row_counts_df = steps.explode_records(spark, data_dir).groupBy("file_id").count()
    assert_same_rows(scanned_df.select("file_id", "pet_count"), row_counts_df)


def test_nutrition_validation_reports_expected_errors(spark):
    bodies = [NUTRITION_XML.replace(old, new, 1) for old, new, _ in NUTRITION_EDITS]
    validated_df = nutrition.check_nutrition_files(files(spark, *bodies)).orderBy(
        "file_id"
    )
    errors = [row.problem for row in validated_df.select("problem").collect()]
    assert [
        (*edit[:2], error) for edit, error in zip(NUTRITION_EDITS, errors)
    ] == NUTRITION_EDITS


def test_parser_memory_is_bounded_as_files_per_task_increase(spark, monkeypatch):
    original_parse = nutrition_xml._document
    sentinel = []

    def parse_with_refcount(body):
        """Parse a document and attach a shared sentinel whose refcount tracks documents still in memory."""
        refcount_entries = [("live", str(sys.getrefcount(sentinel)), "")]
        return {
            **original_parse(body),
            "daily_values": refcount_entries,
            "marker": sentinel,
        }

    def count_retained_documents(file_count):
        documents_df = spark.range(file_count, numPartitions=1).select(
            nutrition_xml.parse_nutrition_document(F.lit(NUTRITION_XML)).alias(
                "document"
            )
        )
        refcount = F.col("document.daily_values")[0]["text"].cast("long")
        return documents_df.agg(F.max(refcount) - F.min(refcount)).first()[0]

    monkeypatch.setattr(nutrition_xml, "_document", parse_with_refcount)
    assert 0 < count_retained_documents(8000) < 2 * count_retained_documents(1000)


def test_parsed_foods_match_source_file_for_mixed_file_sizes_in_one_task(spark):
    def build_document(name, food_count):
        return (
            f"<nutrition>{f'<food><name>{name}</name></food>' * food_count}</nutrition>"
        )

    counts = [20_000, None, 1, *range(200), None, None, 0, 20_000]
    bodies = [
        None if count is None else build_document(n, count)
        for n, count in enumerate(counts)
    ]
    validated_df = nutrition.check_nutrition_files(files(spark, *bodies).coalesce(1))
    names = [
        row.name
        for row in validated_df.orderBy("file_id").select("foods.name").collect()
    ]
    assert names == [
        None if count is None else [str(n)] * count for n, count in enumerate(counts)
    ]


def test_normalizes_large_feed_tags_with_low_memory(low_memory_spark, bulky_feed_dir):
    names_df = steps.normalize_name(low_memory_spark, bulky_feed_dir)
    assert sorted(row.nutrient for row in names_df.collect()) == sorted(
        ReferenceNutritionFeed(bulky_feed_dir).daily
    )


def test_flattens_large_feed_foods_with_low_memory(low_memory_spark, bulky_feed_dir):
    foods_df = steps.flatten_nested(low_memory_spark, bulky_feed_dir)
    assert_same_rows(foods_df, ReferenceNutritionFeed(bulky_feed_dir).foods)


def test_loads_large_feed_nutrients_with_low_memory(low_memory_spark, bulky_feed_dir):
    nutrients_df = feeds.nutrition_food_nutrients_load(low_memory_spark, bulky_feed_dir)
    assert_same_rows(nutrients_df, ReferenceNutritionFeed(bulky_feed_dir).nutrients)


def test_explodes_large_feed_daily_values_with_low_memory(
    low_memory_spark, bulky_feed_dir
):
    daily_values_df = steps.explode_tagged_children(low_memory_spark, bulky_feed_dir)
    assert_same_rows(
        daily_values_df.select("nutrient", "value", "unit"),
        ReferenceNutritionFeed(bulky_feed_dir).stated,
    )


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "1000")
    nutrition.check_nutrition_files(files(session, NUTRITION_XML))
    assert session.conf.get(config_key) == "1000"


def test_undecodable_and_crafted_files_are_quarantined(spark, warehouse, tmp_path):
    contents = {
        "nutrition_files/1.xml": NUTRITION_XML.encode(),
        "nutrition_files/2.xml": NUTRITION_XML.replace("<name>", "<name>é").encode(
            "latin-1", "replace"
        ),
        "pet_files/1.json": b'{"pets":[{"name":"x"}]},null]}<html>',
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    validated_df = nutrition.check_nutrition_files(
        read_source(spark, str(tmp_path), "nutrition_files")
    )
    warehouse.run(
        load_all_feeds, read_source(spark, str(tmp_path), "pet_files"), validated_df
    )
    quarantined_df = warehouse.read(nutrition.NUTRITION_QUARANTINE).selectExpr(
        "reason", "binary(body)"
    )
    assert collect_rows(quarantined_df) == [
        ("malformed", contents["nutrition_files/2.xml"])
    ]
    assert [
        warehouse.read(table).count() for table in (FOODS, PETS, pets.PETS_QUARANTINE)
    ] == [2, 0, 1]


def test_incremental_loads_produce_same_ids_and_daily_values(
    spark, warehouse, sample_dir
):
    validated_df = nutrition.check_nutrition_files(
        read_source(spark, sample_dir, "nutrition_files")
    )
    before_cutoff = F.col("fetched_at") < "2026-02-10"
    for batch_filter in (before_cutoff, ~before_cutoff):
        warehouse.run(nutrition.load_foods, validated_df.filter(batch_filter))
        warehouse.run(nutrition.load_daily_values, validated_df.filter(~batch_filter))
    assert_same_rows(warehouse.read(FOODS), worked_out(sample_dir).foods)
    assert_same_rows(
        warehouse.read(DAILY_VALUES).select("nutrient", "value", "unit"),
        [
            (name, *value_and_unit)
            for name, value_and_unit in worked_out(sample_dir).daily.items()
        ],
    )


def test_file_validation_results(spark, data_dir, feed):
    assert_same_rows(feeds.nutrition_file_check(spark, data_dir), feed.verdicts)


def test_daily_values(spark, data_dir, feed):
    expected = [(name, *value_and_unit) for name, value_and_unit in feed.daily.items()]
    assert_same_rows(feeds.nutrition_daily_values_load(spark, data_dir), expected)


def test_food_tables(spark, data_dir, feed):
    assert_same_rows(
        feeds.nutrition_foods_load(spark, data_dir), [food[:-2] for food in feed.foods]
    )
    assert_same_rows(
        feeds.nutrition_food_nutrients_load(spark, data_dir), feed.nutrients
    )
    assert_same_rows(feeds.nutrition_food_micros_load(spark, data_dir), feed.micros)


def test_daily_value_shares(spark, data_dir, feed):
    daily_values = [feed.daily.get(name, [None])[0] for name in NUTRIENTS]
    micronutrient_kinds = group_by_key(
        (food_id, kind) for food_id, kind, _, value in feed.micros if value > 0
    )
    expected = [
        (
            food_id,
            name,
            *[
                100 * value / daily if daily else None
                for value, daily in zip(feed.amounts[food_id], daily_values)
            ],
            micronutrient_kinds[food_id].count("vitamin"),
            micronutrient_kinds[food_id].count("mineral"),
        )
        for food_id, name, *_ in feed.foods
    ]
    assert_same_rows(feeds.food_daily_value_shares(spark, data_dir), expected)


def test_revision_history(spark, data_dir, feed):
    expected = []
    for product, foods in group_by_key(
        (food[1:3], food) for food in feed.foods
    ).items():
        label_groups = itertools.groupby(
            foods, lambda food: (food[3:7], feed.amounts[food[0]])
        )
        ids_per_revision = [[food[0] for food in group] for _, group in label_groups]
        expected += [
            (
                ids[0],
                *product,
                revision,
                ids[-1],
                len(ids),
                revision == len(ids_per_revision),
            )
            for revision, ids in enumerate(ids_per_revision, start=1)
        ]
    assert_same_rows(feeds.food_revision_history(spark, data_dir), expected)


def test_individual_nutrition_load_steps(spark, awkward_dir):
    feed = worked_out(awkward_dir)

    def run_step(step):
        return step(spark, awkward_dir)

    assert_same_rows(run_step(steps.flatten_nested), feed.foods)
    assert_same_rows(run_step(steps.unpivot_columns), feed.nutrients)
    assert_same_rows(run_step(steps.explode_map), feed.micros)
    assert_same_rows(
        run_step(steps.explode_tagged_children).select("nutrient", "value", "unit"),
        feed.stated,
    )
    assert_same_rows(
        run_step(steps.load_parent_child),
        [
            (food_id, feed.foods[food_id - 1][1], *rest)
            for food_id, *rest in feed.nutrients
        ],
    )
    documents_df = run_step(steps.scan_xml)
    assert_same_rows(
        documents_df.select("file_id", "problem"),
        [result[:2] for result in feed.verdicts],
    )
    labels_df = documents_df.select(F.inline("foods")).select(FOODS.columns[1:7])
    assert_same_rows(labels_df, [food[1:7] for food in feed.foods])
    assert {
        food_id: json.loads(record)
        for food_id, record in run_step(steps.build_nested_record).collect()
    } == {
        food_id: {
            "name": name,
            "manufacturer": manufacturer,
            "nutrients": dict(zip(NUTRIENTS, feed.amounts[food_id])),
        }
        for food_id, name, manufacturer, *_ in feed.foods
    }
    renamed_tags = {
        tag: name
        for tag, name in run_step(steps.normalize_name).collect()
        if tag != name
    }
    assert renamed_tags == {"total-fat": "total_fat", "B-1": "B_1"}
    totals = dict(run_step(steps.parse_int).drop("file_id").collect())
    assert totals == {
        "150": 150,
        " +151 ": 151,
        "1.5": None,
        "2147483648": None,
        None: None,
    }
