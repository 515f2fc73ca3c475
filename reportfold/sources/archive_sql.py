"""Reference SQL (DuckDB dialect) for the archive member catalog and the product list."""

from reportfold.layouts import ENTITIES, PRODUCT_COLUMNS, PRODUCT_FILES

_FILES = ", ".join(f"'{f}'" for f in PRODUCT_FILES)
_ENTITIES = ", ".join(f"'{e}'" for e in ENTITIES)

_MEMBERS = f"""
names AS (
  SELECT DISTINCT archive, member, regexp_replace(member, '^.*/', '') AS file_name FROM archive_lines),
product_archives AS (SELECT DISTINCT archive FROM names WHERE file_name IN ({_FILES})),
kept AS (
  SELECT n.*, n.archive IN (SELECT archive FROM product_archives) AS is_product FROM names n
  WHERE n.archive IN (SELECT archive FROM product_archives)
     OR (lower(substr(n.member, 1, 1)) = 'a' AND contains(n.member, '/') AND suffix(lower(n.member), '.txt')))"""

ARCHIVE_MEMBERS_SQL = f"""
WITH {_MEMBERS},
counts AS (SELECT archive, member, count(DISTINCT line_no) AS lines FROM archive_lines GROUP BY archive, member)
SELECT k.archive, k.member, k.file_name, c.lines FROM kept k JOIN counts c USING (archive, member)"""

MISSING_PRODUCT_MEMBERS_SQL = f"""
WITH {_MEMBERS},
required AS (SELECT unnest([{_FILES}]) AS member)
SELECT p.archive, r.member FROM product_archives p, required r
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.archive = p.archive AND n.file_name = r.member)"""

_ROUTES = f"""
WITH {_MEMBERS},
stems AS (
  SELECT archive, member, file_name, regexp_replace(file_name, '\\.[^.]*$', '') AS stem FROM kept WHERE NOT is_product),
routes AS (
  SELECT archive, member,
         CASE WHEN regexp_matches(upper(right(stem, 4)), '^[0-9]{{2}}Q[0-9]$') AND upper(right(stem, 4)) <= '12Q3'
              THEN 'legacy' ELSE 'current' END AS era,
         lower(substr(file_name, 1, 4)) AS entity, upper(right(stem, 4)) AS release, upper(stem) AS output_name,
         CASE WHEN lower(substr(file_name, 1, 4)) IN ({_ENTITIES}) THEN 'routed' ELSE 'skipped' END AS status
  FROM stems)"""

ROUTE_MEMBERS_SQL = _ROUTES + "\nSELECT * FROM routes"

HEADER_LAYOUTS_SQL = _ROUTES + """,
headers AS (
  SELECT DISTINCT archive, member, regexp_replace(line, '\\r$', '') AS header FROM archive_lines WHERE line_no = 1)
SELECT r.era, r.entity, h.header, count(*) AS members
FROM routes r JOIN headers h USING (archive, member)
WHERE r.status = 'routed'
GROUP BY r.era, r.entity, h.header"""

PARSE_PRODUCTS_SQL = "SELECT archive, line_no, " + ", ".join(
    f"nullif(string_split(line, '~')[{i + 1}], '') AS {c}" for i, c in enumerate(PRODUCT_COLUMNS)) + """
FROM (SELECT DISTINCT archive, member, line_no, line FROM archive_lines
      WHERE regexp_replace(member, '^.*/', '') = 'products.txt' AND line_no > 1 AND line <> '')"""

PRODUCT_FORM_ROUTE_SQL = f"""
WITH products AS ({PARSE_PRODUCTS_SQL})
SELECT dfroute,
       CASE WHEN contains(dfroute, ';') THEN regexp_extract(dfroute, '(?s)^(.*);', 1) END AS drug_form,
       CASE WHEN contains(dfroute, ';') THEN regexp_extract(dfroute, '(?s);(.*)$', 1) END AS route
FROM (SELECT DISTINCT dfroute FROM products WHERE dfroute IS NOT NULL)"""
