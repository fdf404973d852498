-- uses: match_candidates
SELECT * FROM match_candidates
QUALIFY row_number() OVER (PARTITION BY shop_key, order_orderitemid
                           ORDER BY datetimeorderplaced DESC NULLS LAST, orderid, source_file, source_row) = 1
