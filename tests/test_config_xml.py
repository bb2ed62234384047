"""Shredding and typing of the scan config (documents made up for the test)."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from fixtures import config_xml, setting, world
from shelfscan.plans import config

DOC = ('<ScanData><Config CategoryCompanyObjectCode="A-1" AOMMaterialID="7"/>'
       '<Config CategoryCompanyObjectCode="B-2" OPCOMaterialID="" AOMMaterialID=" 8 "/>'
       '<Config CategoryCompanyObjectCode="C-3" OPCOMaterialID="+9" '
       'FirstChainSubmittedDate="2016-01-01T00:00:00"/></ScanData>')


def rows(spark, settings, fn=config.placeholder_config, **kw):
    t = world(spark, system_setting=settings, **kw)
    return [tuple(r) for r in fn(t.system_setting, t.company_object).collect()]


def test_missing_attribute_is_null_and_empty_is_zero(spark):
    got = sorted(rows(spark, [setting(DOC)]), key=lambda r: r[0])
    assert [(r[0], r[1], r[2]) for r in got] == [("A-1", None, 7), ("B-2", 0, 8), ("C-3", 9, None)]
    assert [r[3] for r in got][2].year == 2016 and got[0][3] is None


def test_non_integer_placeholder_fails_naming_the_setting(spark):
    bad = '<ScanData><Config CategoryCompanyObjectCode="A-1" OPCOMaterialID="n/a"/></ScanData>'
    with pytest.raises((PySparkException, Py4JJavaError)) as err:
        rows(spark, [setting(bad, setting_id="SET-BAD")])
    assert "SET-BAD" in str(err.value)


def test_several_active_settings_fail(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        rows(spark, [setting(DOC, setting_id="S1"), setting(DOC, setting_id="S2")])


def test_no_active_setting_gives_no_rows(spark):
    assert rows(spark, [setting(DOC, active=False)]) == []


def test_wrapped_scan_data_and_whitespace(spark):
    doc = ('<Settings><Version>2</Version><ScanData>\n  <Config CategoryCompanyObjectCode="A-1" '
           'OPCOMaterialID="1"/>\n</ScanData><Other><Config CategoryCompanyObjectCode="X"/></Other>'
           '</Settings>')
    t = world(spark, system_setting=[setting(doc, active=False)])
    got = [tuple(r) for r in config.config_xml_shred(t.system_setting).collect()]
    assert [(r[3], r[4], r[5]) for r in got] == [(1, "A-1", "1")]


def test_broken_documents_give_no_rows_and_one_error_each(spark):
    docs = [setting('<ScanData><Config CategoryCompanyObjectCode="A', setting_id="B1"),
            setting('<ScanData></ScanData><extra/>', setting_id="B2", active=False),
            setting('<ScanData><Config CategoryCompanyObjectCode="A" AOMMaterialID="x1" '
                    'FirstChainSubmittedDate="soon"/></ScanData>', setting_id="B3", active=False)]
    t = world(spark, system_setting=docs)
    assert [r["setting_id"] for r in config.config_xml_shred(t.system_setting).collect()] == ["B3"]
    errs = config.config_conversion_errors(t.system_setting, "i", "p", "u", "2017-01-01 00:00:00")
    got = sorted((r["setting_id"], r["attribute"], r["value"]) for r in errs.collect())
    assert got == [("B1", None, None), ("B2", None, None), ("B3", "AOMMaterialID", "x1"),
                   ("B3", "FirstChainSubmittedDate", "soon")]


def test_scope_needs_cutoff_category_and_parent(spark):
    doc = ('<ScanData><Config CategoryCompanyObjectCode="mfr0001-c1 " '
           'FirstChainSubmittedDate="2016-01-01"/>'
           '<Config CategoryCompanyObjectCode="MFR0002-C2" FirstChainSubmittedDate="2016-01-01"/>'
           '<Config CategoryCompanyObjectCode="MFR0001-C3" FirstChainSubmittedDate=""/></ScanData>')
    companies = [
        {"company_id": "CO1", "code": "MFR0001", "object_type": "COMPANY", "active": True},
        {"company_id": "C1", "code": "MFR0001-C1  ", "object_type": "CATEGORY", "active": True},
        {"company_id": "C2", "code": "MFR0002-C2", "object_type": "CATEGORY", "active": True},
        {"company_id": "C3", "code": "MFR0001-C3", "object_type": "CATEGORY", "active": True}]
    got = rows(spark, [setting(doc)], fn=config.status_scope, company_object=companies)
    assert [(r[0], r[1], r[2]) for r in got] == [("mfr0001-c1 ", "C1", "CO1")]


def test_blank_placeholder_id_fails_and_empty_one_is_zero(spark):
    def ids(text):
        t = world(spark, system_setting=[setting(config_xml({"CategoryCompanyObjectCode": "A", "OPCOMaterialID": text}))])
        return [r.own_material_id for r in config.placeholder_config(t.system_setting, t.company_object).collect()]

    assert ids("") == [0] and ids("7") == [7]
    with pytest.raises(Exception, match="SCAN-UNMATCHED-MATERIALID setting SET1: OPCOMaterialID is not an integer"):
        ids(" ")
