"""DuckDB reference queries that the tests use to validate the corpus queries."""

NEAR_DUPLICATE_COMPONENTS = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), shingles as (
    select distinct doc_id, unnest(case when len(words) < 2 then words
        else list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) end) as shingle
    from worded
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by 1
), overlaps_by_pair as (
    select a.doc_id as one, b.doc_id as other, count(*) as shared
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by 1, 2
), links as (
    select one, other
    from overlaps_by_pair join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, reachable) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reached join links on one = reachable
)
select doc_id, n_shingles, min(reachable) as component_id, doc_id = min(reachable) as kept
from sizes join reached using (doc_id)
group by 1, 2
"""

# The columns of `rule_based_quality` that do not depend on the label model.
BASE_QUALITY_COUNTS = r"""
with worded as (
    select doc_id, coalesce(text, '') as body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) as lines
    from documents
), windows as (
    select doc_id, unnest(range(1, len(words) - 3)) as start,
        unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) as phrase
    from worded
), repeated as (
    select doc_id, start from windows qualify count(*) over (partition by doc_id, phrase) > 1
), covered as (
    select doc_id, count(distinct place) as repeats
    from (select doc_id, unnest(range(start, start + 5)) as place from repeated)
    group by 1
)
select doc_id, len(words) as n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines, coalesce(repeats, 0) as n_repeat_words,
    n_words < 10 or 100 * n_repeat_words > 20 * n_words as base_failed
from worded left join covered using (doc_id)
"""

# The columns of `url_verdicts` that do not depend on host reputation; `verdict` is null if no rule matches.
URL_RULE_VERDICTS = """
with rules(verdict, rule_host, rule_path) as (
    values ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, rule_host || rule_path as rule, verdict
from located left join rules
    on (host = rule_host or ends_with(host, '.' || rule_host)) and starts_with(path, rule_path)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1
"""
