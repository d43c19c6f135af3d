"""Tests for Geo-XML parsing. All documents are synthetic, including the malformed one and the XXE payload."""

from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.support import read_pandas, rows, write_table
from venuelens.plans.maps import map_document_bounds, read_overlays, read_placemarks
from venuelens.sources.tables import Database

PLACEMARKS_KML = """<?xml version="1.0" encoding="ISO-8859-1"?>
<kml xmlns="urn:example:maps" xmlns:k="urn:example:other"><name>Not a placemark</name>
<!-- <Placemark><name>Hidden</name></Placemark> -->
<Folder><Folder><Placemark>
  <name>
    Café &amp; <!-- gap -->Bar </name><description><![CDATA[<b>hot</b>]]></description><styleUrl>#pin</styleUrl>
  <Point><coordinates> 8.5,
     49.25,  1e1 </coordinates></Point><Point><coordinates>0,0</coordinates></Point>
</Placemark></Folder></Folder>
<Placemark><name>Road</name><LineString><coordinates>1,1 2,2</coordinates></LineString></Placemark>
<k:Placemark><k:coordinates>200,north</k:coordinates></k:Placemark>
<Placemark/>
</kml>"""

OVERLAYS_KML = """<kml>
<GroundOverlay><name>Plan</name><Icon><href> plan.png </href></Icon>
  <LatLonBox><north> 2</north><south>-1.5</south><east>-179</east><west>179</west></LatLonBox></GroundOverlay>
<GroundOverlay><north>up</north><east>1</east></GroundOverlay>
</kml>"""

XXE_KML = """<!DOCTYPE kml [<!ENTITY secret SYSTEM "file:///etc/hostname">]>
<kml><Placemark><name>&secret;</name></Placemark></kml>"""

KML_BODIES = {
    1: PLACEMARKS_KML,
    2: OVERLAYS_KML,
    3: PLACEMARKS_KML[:-9],
    4: None,
    5: "<kml/>",
    6: XXE_KML,
}


@pytest.fixture
def documents(spark, tmp_path) -> str:
    return write_table(
        tmp_path,
        "map_documents",
        [{"map_id": map_id, "body": body} for map_id, body in KML_BODIES.items()],
    )


def test_reads_point_placemarks_and_records_unparsed_documents(
    spark, documents, tmp_path
):
    assert rows(read_placemarks(spark, documents, tmp_path)) == [
        (1, 1, "Café & Bar", "<b>hot</b>", "#pin", 8.5, 49.25, 10.0),
        (1, 3, "", "", "", 200.0, None, None),
        (1, 4, "", "", "", None, None, None),
    ]
    assert rows(Database(spark, tmp_path).read("unparsed_documents")) == [
        (3,),
        (4,),
        (6,),
    ]


def test_reads_overlays(spark, documents):
    assert rows(read_overlays(spark, documents)) == [
        (2, 1, "Plan", "", "plan.png", 2.0, -179.0, -1.5, 179.0),
        (2, 2, "", "", "", None, 1.0, None, None),
    ]


def test_document_and_overall_bounds_cover_valid_coordinates(spark, documents):
    overall_bounds = (-1.5, 49.25, -179.0, 179.0)
    assert rows(map_document_bounds(spark, documents)) == [
        (1, 1, 49.25, 49.25, 8.5, 8.5, *overall_bounds),
        (2, 2, -1.5, 2.0, -179.0, 179.0, *overall_bounds),
    ]


def test_reads_files_using_declared_encoding(spark, tmp_path):
    (tmp_path / "town.kml").write_text(PLACEMARKS_KML, "latin-1")
    (tmp_path / "plans.kml").write_text(OVERLAYS_KML, "utf-16")
    (tmp_path / "cut.xml").write_text(PLACEMARKS_KML[:-9])
    (tmp_path / "picture.kml").write_bytes(bytes(range(255, 0, -1)))
    (tmp_path / "unknown.xml").write_text(
        '<?xml version="1.0" encoding="made-up"?><kml/>'
    )
    assert rows(read_placemarks(spark, tmp_path, tmp_path / "out"), "name") == [
        ("",),
        ("",),
        ("Café & Bar",),
    ]
    unparsed = rows(
        Database(spark, tmp_path / "out").read("unparsed_documents"), "file_name"
    )
    assert unparsed == [("cut.xml",), ("picture.kml",), ("unknown.xml",)]
    assert (
        read_overlays(spark, tmp_path).count()
        == map_document_bounds(spark, tmp_path).count()
        == 2
    )


def test_placemarks_match_dom_parser(spark, medium):
    def extract_text(element, tag_name: str) -> str:
        nodes = [
            node
            for descendant in element.getElementsByTagNameNS("*", tag_name)[:1]
            for node in descendant.childNodes
        ]
        return "".join(
            node.data for node in nodes if isinstance(node, minidom.Text)
        ).strip()

    expected = []
    for map_id, body in (
        read_pandas(medium, "map_documents").dropna().itertuples(index=False)
    ):
        try:
            placemarks = minidom.parseString(body).getElementsByTagNameNS(
                "*", "Placemark"
            )
        except ExpatError:
            continue
        for placemark_no, placemark in enumerate(placemarks, 1):
            if " " not in " ".join(
                extract_text(placemark, "coordinates").split()
            ).replace(", ", ","):
                expected.append(
                    (
                        map_id,
                        placemark_no,
                        extract_text(placemark, "name"),
                        extract_text(placemark, "description"),
                    )
                )
    assert rows(
        read_placemarks(spark, medium), "map_id", "placemark_no", "name", "description"
    ) == sorted(expected)
