WITH rules(site, folder, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), judged AS (
    SELECT *,
           (SELECT arg_max({'rule': site || folder, 'verdict': verdict}, length(site || folder))
            FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)) AS best,
           (SELECT arg_max(word, (length(word), word))
            FROM unnest(['ads', 'adserver', 'adult', 'bets', 'betting', 'casino', 'casinos',
                         'gambling', 'jackpot', 'pills', 'poker', 'porn', 'spam', 'torrent',
                         'viagra', 'warez', 'xxx']) AS blocked(word)
            WHERE list_contains(regexp_extract_all(host || path, '[A-Za-z0-9]+'), word)) AS word
    FROM parts
)
SELECT page_id, host, path, best.rule AS rule,
       coalesce(best.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
       if(best IS NULL, word, NULL) AS blocked_word
FROM judged
