SELECT * FROM order_lines
QUALIFY row_number() OVER (
    PARTITION BY s_ord_num, s_ord_item
    ORDER BY loaded_at DESC, doc_type DESC NULLS LAST, doc_date DESC NULLS LAST, fiscyear DESC NULLS LAST,
        salesorg DESC NULLS LAST, ship_cond DESC NULLS LAST, sold_to DESC NULLS LAST, zzna_cd DESC NULLS LAST,
        material DESC NULLS LAST, plant DESC NULLS LAST, cml_or_qty DESC NULLS LAST, reason_rej DESC NULLS LAST
) = 1
