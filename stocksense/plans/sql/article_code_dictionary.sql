SELECT code_legacy, max(matnr) AS matnr FROM article_master WHERE code_legacy IS NOT NULL GROUP BY code_legacy
