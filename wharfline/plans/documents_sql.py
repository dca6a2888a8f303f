"""DuckDB reference queries for the plans in ``documents``."""

from wharfline.plans.inputs_sql import (
    DOCUMENTS,
    day,
    elements,
    member,
    number,
    number_text,
    string,
    terms,
)

_TAGS = f"""list_distinct(list_transform(
    coalesce({elements("doc", "tags")}, [{member("doc", "tags")}]), lambda tag: {string("tag")}
))"""

_OCCURRENCES = f"""(
    SELECT index_name, doc_id, len(terms) AS length, unnest(terms) AS term,
           generate_subscripts(terms, 1) AS position
    FROM {DOCUMENTS}
)"""

_POSTINGS = f"""(
    SELECT index_name, term, doc_id, length, count(*)::INT AS frequency,
           min(position)::INT AS first_position,
           count(*) OVER (PARTITION BY index_name, term) AS document_frequency
    FROM {_OCCURRENCES}
    GROUP BY index_name, term, doc_id, length
)"""

_TERM_SCORES = f"""(
    SELECT index_name, doc_id, term,
           ln(1 + (n - document_frequency + 0.5) / (document_frequency + 0.5)) * 2.2 * frequency
           / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length)) AS part
    FROM {_POSTINGS}
    JOIN (
        SELECT index_name, count(*) AS n, avg(len(terms)) AS mean_length
        FROM {DOCUMENTS} WHERE len(terms) > 0 GROUP BY ALL
    ) USING (index_name)
)"""

UPSERTED_DOCUMENTS = f"""
    SELECT index_name, doc_id, seq, written_at, version, {string("doc", "title")} AS title, source
    FROM {DOCUMENTS}
"""

DOCUMENT_PAGES = f"""
    SELECT index_name, doc_id, seq, (row_number() OVER (w ORDER BY doc_id) + 9) // 10 AS page,
           count(*) OVER w AS total, source
    FROM {DOCUMENTS}
    WINDOW w AS (PARTITION BY index_name)
"""

FLAT_DOCUMENTS = f"""
    SELECT index_name, doc_id, {string("doc", "title")} AS title,
           {string("doc", "category")} AS category,
           try_cast({number_text("doc", "rating")} AS DOUBLE) AS rating,
           {day(string("doc", "published"))} AS published,
           {string("doc", "author", "name")} AS author_name,
           {string("doc", "author", "country")} AS author_country,
           len({elements("doc", "tags")})::INT AS tag_count
    FROM {DOCUMENTS}
"""

SERVICE_DOCUMENTS = f"""
    SELECT index_name, doc_id, seq, {string("doc", "category")} AS category,
           {number("doc", "rating")} AS rating,
           {string("doc", "author", "country")} AS author_country
    FROM {DOCUMENTS}
    WHERE category IN ('shipping', 'billing', 'returns') AND rating BETWEEN 2 AND 4.5
      AND author_country IS NOT NULL AND NOT list_contains({_TAGS}, 'draft')
"""

BEST_DOCUMENTS = f"""
    SELECT index_name,
           (row_number() OVER (PARTITION BY index_name ORDER BY round(sum(part), 6) DESC, doc_id))
           ::INT AS place,
           doc_id, sum(part) AS score
    FROM {_TERM_SCORES}
    WHERE term IN ('late', 'delivery', 'refund')
    GROUP BY index_name, doc_id
    QUALIFY place <= 10
"""

SAVED_SEARCH_HITS = f"""
    SELECT search_id,
           (row_number() OVER (PARTITION BY search_id ORDER BY round(sum(part), 6) DESC, doc_id))
           ::INT AS place,
           doc_id, sum(part) AS score
    FROM (SELECT *, unnest(list_distinct({terms("query_text")})) AS term FROM saved_searches)
    JOIN {_TERM_SCORES} USING (index_name, term)
    GROUP BY search_id, max_hits, doc_id
    QUALIFY place <= coalesce(max_hits, 10)
"""

SPELLING_VARIANTS = f"""
    SELECT search_id, term, variant, documents
    FROM (SELECT *, unnest(list_distinct({terms("query_text")})) AS term FROM saved_searches)
    JOIN (SELECT index_name, term AS variant, count(*) AS documents FROM {_POSTINGS} GROUP BY ALL)
    USING (index_name)
    WHERE variant <> term AND abs(len(variant) - len(term)) <= 1 AND list_bool_or([
        term[:i] = variant[:i]
        AND (term[i + 2:] IN (variant[i + 1:], variant[i + 2:]) OR term[i + 1:] = variant[i + 2:])
        FOR i IN range(len(term) + 1)
    ])
"""

PHRASE_HITS = f"""
    SELECT index_name, doc_id, len(starts)::INT AS occurrences, starts[1]::INT AS first_position,
           array_to_string(terms[greatest(starts[1] - 3, 1):starts[1] + 4], ' ') AS snippet
    FROM (
        SELECT *,
               [i FOR i IN range(1, len(terms)) IF terms[i:i + 1] = ['late', 'delivery']] AS starts
        FROM {DOCUMENTS}
    )
    WHERE len(starts) > 0
"""

# DuckDB's edit distance counts bytes, so replace each non-ASCII character with a single byte.
FUZZY_HITS = f"""
    SELECT index_name, doc_id, first(term ORDER BY edits, term) AS best_term,
           min(edits)::INT AS distance, count(*)::INT AS matches
    FROM (
        SELECT *, levenshtein(regexp_replace(term, '[^ -~]', '?', 'g'), 'warranty') AS edits
        FROM {_OCCURRENCES}
    )
    WHERE edits <= 2
    GROUP BY ALL
"""

REFUND_FACETS = f"""
    WITH found AS (
        SELECT *, {number("doc", "rating")} AS rating
        FROM {DOCUMENTS} WHERE list_contains(terms, 'refund')
    )
    SELECT index_name, facet, facet_value, count(*) AS hits, avg(rating) AS mean_rating
    FROM (
        SELECT *, 'category' AS facet, {string("doc", "category")} AS facet_value FROM found
        UNION ALL
        SELECT *, 'country', {string("doc", "author", "country")} FROM found
        UNION ALL
        SELECT *, 'tag', unnest({_TAGS}) FROM found
    )
    WHERE facet_value IS NOT NULL
    GROUP BY ALL
"""

TERM_POSTINGS = f"SELECT * EXCLUDE (length) FROM {_POSTINGS}"

INDEXED_CUSTOMERS = """
    WITH contacts AS (
        SELECT customer_id, count(DISTINCT email)::INT AS email_count
        FROM warehouse_customers
        WHERE customer_id IS NOT NULL
        GROUP BY ALL
    ), purchases AS (
        SELECT customer_id, product, count(*) AS orders FROM warehouse_orders GROUP BY ALL
    )
    SELECT customer_id AS doc_id, email_count, count(orders)::INT AS product_count,
           coalesce(sum(orders), 0)::BIGINT AS order_count,
           first(product ORDER BY orders DESC, product NULLS LAST) AS top_product
    FROM contacts LEFT JOIN purchases USING (customer_id)
    GROUP BY customer_id, email_count
"""
