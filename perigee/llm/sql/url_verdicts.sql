WITH parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), site_rules (rule_host, rule_path, verdict) AS (
    VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
), keywords (word) AS (
    SELECT unnest(['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'xxx'])
), judged AS (
    SELECT
        parts.*,
        (
            SELECT arg_max({'rule': rule_host || rule_path, 'verdict': verdict}, length(rule_host || rule_path))
            FROM site_rules
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        ) AS site,
        (
            SELECT first('*^' || word || '^*' ORDER BY length(word) DESC, word DESC)
            FROM keywords
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
        ) AS keyword
    FROM parts
)
SELECT
    page_id,
    host,
    path,
    site.rule AS rule,
    coalesce(site.verdict, if(keyword IS NULL, 'allow', 'block')) AS verdict,
    if(site IS NULL, keyword, NULL) AS keyword_rule
FROM judged
