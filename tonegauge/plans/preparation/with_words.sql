-- The rows of texts, with the words of their text, stop words included.
SELECT *, list_filter(
    (text).replace('İ', 'i' || chr(775)).lower()
        .replace(chr(10), '')
        .replace(chr(11), ' ')
        .regexp_replace('rt\s+', '', 'g')
        .regexp_replace('\s+@\w+', '', 'g')
        .regexp_replace('@\w+', '', 'g')
        .regexp_replace('\s+#\w+', '', 'g')
        .regexp_replace('#\w+', '', 'g')
        .regexp_replace('(https|http|htt)://[\w/%.-]+', '', 'g')
        .regexp_replace('(https|http|htt)://[\w/%.-]+\s+', '', 'g')
        .regexp_replace('(https|http|htt)//[\w/%.-]+\s+', '', 'g')
        .regexp_replace('(https|http|htt)//[\w/%.-]+', '', 'g')
        .regexp_split_to_array('\W+'),
    lambda piece: regexp_full_match(piece, '[a-z]+')
) AS words
FROM texts
