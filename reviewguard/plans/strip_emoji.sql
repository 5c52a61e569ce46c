SELECT review_id, regexp_replace(review_text, '[\x{2500}-\x{2BEF}\x{10000}-\x{10FFFF}\x{200D}\x{FE0F}\x{231A}\x{23CF}\x{23E9}\x{3030}]', '', 'g') AS text FROM staged
