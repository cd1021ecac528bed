SELECT reply_id,
       list_slice(list_filter(list_transform(string_split_regex(coalesce(reply, ''), '\r?\n'), lambda x: regexp_replace(x, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
                              lambda x: x <> '' AND NOT starts_with(x, '#')), 1, 5) AS lines
FROM model_replies
