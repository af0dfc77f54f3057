"""Made-up pages, labelled by hand, from which the extraction model learns.

A number in braces stands for that many words of running text.  `data-main` marks an element whose text is wanted, with all
below it; `data-other` marks one whose text is not.  What stands outside of any mark is not wanted.
"""

PAGES = [
    """<body><nav><ul><li><a>{1}</a></li><li><a>{2}</a></li><li><a>{1}</a></li></ul></nav><div class="ad">{6}</div>
    <article data-main><h1>{8}</h1><p>{60}</p><p>{2}</p><p>{35}</p><p>{90}</p><p>{1}</p></article><footer>{9}</footer></body>""",
    """<body><header class="site-header"><a class="logo">{2}</a><form class="search-form"><label>{1}</label><button>{1}</button></form></header>
    <main data-main><h1>{6}</h1><p>{45}</p><h2>{3}</h2><p>{80}</p><ul><li>{7}</li><li>{12}</li><li>{4}</li></ul><p>{30}</p>
    <div class="advert banner" data-other>{5}</div><p>{50}</p></main><aside class="sidebar"><h3>{2}</h3><p>{18}</p><ul><li><a>{4}</a></li><li><a>{5}</a></li></ul></aside><footer>{12}</footer></body>""",
    """<body><div id="cookie-notice" class="notice">{20}<button>{1}</button></div><div id="header"><div class="menu"><a>{1}</a><a>{1}</a><a>{2}</a></div></div>
    <div id="content" data-main><div class="post"><h2 class="entry-title">{7}</h2><div class="entry-content"><p>{70}</p><blockquote><p>{25}</p></blockquote><p>{40}</p></div></div>
    <div id="comments" class="comments" data-other><h3>{2}</h3><div class="comment"><p>{22}</p></div><div class="comment"><p>{9}</p></div><form class="comment-form"><label>{2}</label></form></div></div><div id="footer"><p>{8}</p></div></body>""",
    """<body><div class="topbar notification"><p>{10}</p></div><nav class="breadcrumb"><a>{1}</a><a>{2}</a></nav>
    <article data-main><header><h1>{9}</h1></header><div class="article-body"><p>{55}</p><figure><figcaption>{10}</figcaption></figure><p>{65}</p><pre>{20}</pre><p>{3}</p></div>
    <div class="share social" data-other><a>{1}</a><a>{1}</a></div><section class="related" data-other><h3>{2}</h3><ul><li><a>{6}</a></li><li><a>{7}</a></li></ul></section></article>
    <section class="reader-comments"><h2>{2}</h2><article class="comment"><p>{30}</p></article><article class="comment"><p>{14}</p></article></section><footer class="site-footer"><p>{15}</p><ul><li><a>{1}</a></li></ul></footer></body>""",
    """<body><div class="wrapper"><div class="navbar"><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></div><div class="row"><div class="main-content story" data-main><h1>{5}</h1>
    <p>{48}</p><p>{66}</p><table><tr><th>{1}</th><th>{1}</th></tr><tr><td>{2}</td><td>{3}</td></tr></table><p>{28}</p></div><div class="sidebar widget"><h4>{2}</h4><p>{25}</p><div class="ads">{7}</div></div></div><div class="footer copyright">{6}</div></div></body>""",
    """<body><header><h1>{2}</h1><p class="tagline">{6}</p><nav><a>{1}</a><a>{1}</a></nav></header><div class="newsletter signup"><h3>{3}</h3><p>{14}</p><form><button>{1}</button></form></div>
    <section data-main class="text"><p>{75}</p><p>{5}</p><h3>{4}</h3><p>{44}</p><ol><li>{15}</li><li>{9}</li></ol></section><div class="sponsored promo"><p>{16}</p></div><div class="disqus comments"><div>{12}</div></div><footer>{5}</footer></body>""",
    """<body><div role="banner"><p>{3}</p></div><div role="navigation"><a>{1}</a><a>{1}</a></div><div role="main" data-main><h1>{7}</h1><div>{52}</div><div>{61}</div><div>{4}</div></div>
    <div role="complementary"><p>{19}</p></div><div role="contentinfo"><p>{7}</p></div><div class="modal popup" hidden><p>{17}</p></div></body>""",
    """<body><nav class="menu"><ul><li><a>{2}</a></li></ul></nav><aside class="notice alert">{12}</aside><article data-main class="post"><h1>{10}</h1><p>{33}</p><p>{120}</p><p>{2}</p><aside class="ad" data-other>{8}</aside><p>{47}</p>
    <form data-other><p>{6}</p><label>{2}</label></form><footer data-other><p>{8}</p></footer></article><section id="comments"><h2>{1}</h2><ol><li><p>{26}</p></li><li><p>{11}</p></li></ol></section><footer><p>{10}</p></footer></body>""",
    """<body><nav><ul><li><a>{1}</a></li><li><a>{1}</a></li></ul></nav><div class="ad">{9}</div><article data-main><h1>{8}</h1><p>{11}</p><p>{9}</p></article><footer>{5}</footer></body>""",
    """<body><nav><a>{1}</a></nav><div class="ad">{4}</div><article data-main><h1>{3}</h1><p>{3}</p></article><footer>{16}</footer></body>""",
    """<body><article data-main><h1>{12}</h1><p>{14}</p><p>{12}</p><p>{20}</p><p>{8}</p></article><footer>{11}</footer></body>""",
    """<body><div class="content" data-main><h2>{4}</h2><p>{5}</p><p>{10}</p><p>{4}</p><p>{18}</p></div><div class="footer">{7}</div></body>""",
    """<body data-main><h1>{5}</h1><p>{40}</p><p>{12}</p><p>{4}</p></body>""",
    """<body data-main><p>{17}</p></body>""",
    "<p data-main>{17}</p>",
    "<p data-main>{30}</p><p data-main>{6}</p>",
    "<h1 data-main>{4}</h1><div data-main>{30}</div>",
    """<body><header><h1>{1}</h1></header><div id="main" data-main><p>{60}</p><p>{22}</p></div><footer>{2}</footer></body>""",
    """<body><header><h1><a>{2}</a></h1><h2>{5}</h2></header><article data-main><h1>{6}</h1><p>{30}</p></article><footer>{4}</footer></body>""",
    """<body><header id="top"><h1>{3}</h1><p>{4}</p></header><main data-main><p>{30}</p><h2>{3}</h2><p>{41}</p></main></body>""",
    """<body><div id="menu" class="menu"><a>{1}</a></div><div id="content" data-main><h2>{4}</h2><p>{64}</p></div><div class="sidebar">{70}</div><div class="ad">{40}</div><div class="footer">{50}</div></body>""",
    """<body><div class="content" data-main><p>{64}</p><p>{31}</p></div><div id="sidebar" class="sidebar"><p>{45}</p></div><div class="comments"><div class="comment">{80}</div><div class="comment">{33}</div></div></body>""",
    """<body><aside class="sidebar">{60}</aside><main data-main><p>{64}</p></main><div class="cookie notice banner">{55}</div><div class="ad advert advertisement">{30}</div><footer>{60}</footer></body>""",
    """<body><article data-main><p>{50}</p><p>{70}</p><div class="sidebar" data-other>{40}</div><div class="ad" data-other>{28}</div></article><section class="comments" id="comments"><p>{90}</p><p>{40}</p></section></body>""",
    """<body><article data-main><p>{40}</p><ul><li>{2}</li><li>{3}</li><li>{9}</li></ul></article></body>""",
    """<body><div class="content" data-main><p>{35}</p><ul><li>{2}</li><li>{2}</li></ul><ol><li>{14}</li><li>{3}</li></ol><p>{20}</p></div></body>""",
    """<body><nav><ul><li><a>{1}</a></li><li><a>{2}</a></li></ul></nav><article data-main><h1>{5}</h1><p>{30}</p><p><a>{5}</a></p><p>{26}</p><ul><li>{2}</li><li><a>{3}</a></li></ul></article><footer>{6}</footer></body>""",
    """<body><main data-main><p>{50}</p><p><a>{9}</a></p><table><tr><td>{1}</td><td>{4}</td></tr><tr><td>{2}</td><td>{1}</td></tr></table><dl><dt>{2}</dt><dd>{11}</dd></dl></main></body>""",
    "<div data-main>{60}</div><div data-main>{40}</div>",
    "<body data-main><div>{45}</div><div>{70}</div><div>{8}</div></body>",
    "<body data-main><div><div>{55}</div><div>{30}</div></div></body>",
    "<article data-main><p>{60}</p><ul><li>{2}</li><li>{2}</li></ul></article>",
    """<body><article data-main><h1>{6}</h1><ul><li>{1}</li><li>{2}</li><li>{4}</li></ul><p>{70}</p><ol><li>{3}</li><li>{2}</li></ol></article><footer>{5}</footer></body>""",
    "<div data-main>{60}</div><div data-main>{64}</div>",
    "<div data-main>{40}</div><div data-main>{44}</div><div data-main>{38}</div>",
    "<div data-main><div>{40}</div><div>{50}</div></div>",
    "<body><div data-main><div>{41}</div><div>{52}</div><div>{9}</div><div>{70}</div></div></body>",
    """<body><article data-main><p>{40}</p><ul><li><a>{1}</a></li><li><a>{1}</a></li><li><a>{3}</a></li></ul><p>{50}</p></article></body>""",
    """<body><nav><a>{1}</a></nav><article data-main><h1>{4}</h1><p>{44}</p><ul><li><a>{1}</a></li><li><a>{2}</a></li></ul><p>{40}</p></article><footer>{7}</footer></body>""",
]
