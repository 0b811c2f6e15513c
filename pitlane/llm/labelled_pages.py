"""Made-up web pages with labels, from which the main-text model learns.

``data-content="1"`` marks an element as main text and ``"0"`` as anything else; a label holds
for all that is inside, and a page begins as anything else. The pages cover common layouts.
"""

_LONG = "The river rose overnight, and by morning the lower fields stood under water as far as the old mill. Nobody could remember such a spring."
_NEXT = "Farmers moved their animals to higher ground while volunteers filled sandbags near the bridge, which stayed open until noon."
_SHORT = "It rained again."
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li><li><a href="/contact">Contact</a></li></ul>'
_SOURCES = '<ul><li><a href="/a">Water board, yearly report</a></li><li><a href="/b">Town archive, maps of 1910</a></li><li><a href="/c">Letters</a></li></ul>'
_LINKED = f'<p><a href="/report">{_NEXT}</a></p>'

LABELLED_PAGES = (
    f"""<html><head><title>Flood</title></head><body><nav>{_MENU}</nav><div class="ad">Buy two tyres and get a third one free this week.</div>
    <article data-content="1"><h1>Flood reaches the mill</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_NEXT}</p></article>
    <footer>&copy; Valley Post. All rights reserved. Reach us at any time.</footer></body></html>""",
    f"""<html><body><header><div class="logo">Valley Post</div><nav class="main-nav">{_MENU}</nav></header>
    <div class="cookie-banner notice">We use cookies to improve your visit. <button>Accept</button></div>
    <main><article data-content="1"><h1>A spring to remember</h1><p>{_NEXT}</p><h2>At the bridge</h2><p>{_LONG}</p><ul><li>Wear boots.</li><li>Keep dogs on a lead.</li></ul></article>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I live near the mill and we saw it coming for days, honestly.</p></div><div class="comment"><p>Great report, thanks!</p></div></section></main>
    <aside class="sidebar"><h3>Most read</h3>{_MENU}</aside><footer class="site-footer"><p>Imprint and privacy notice of the Valley Post.</p></footer></body></html>""",
    f"""<html><body><div id="header"><h1>My garden diary</h1><p>Notes from a small plot</p></div><div id="menu">{_MENU}</div>
    <div id="content" data-content="1"><div class="post"><h2>Beans</h2><p>{_LONG}</p><blockquote>{_SHORT}</blockquote><p>{_NEXT}</p></div></div>
    <div id="sidebar"><div class="widget"><h3>Archive</h3>{_MENU}</div><div class="widget"><p>Subscribe to get every new note by mail, once a week at most.</p></div></div>
    <div id="footer"><p>Powered by a very old computer in the cellar.</p></div></body></html>""",
    f"""<html><body><p data-content="1">{_LONG}</p><p data-content="1">{_NEXT}</p><p data-content="1">{_SHORT}</p></body></html>""",
    f"""<html><body><div class="topbar">{_MENU}</div><div class="article-body entry-content" data-content="1"><p>{_NEXT}</p><div class="ad advert" data-content="0">Advertisement: cheap flights to anywhere, book today.</div>
    <p>{_LONG}</p><form class="newsletter" data-content="0"><p>Sign up for our newsletter and never miss a story.</p><label>Mail</label><input name="mail"><button>Send</button></form><p>{_SHORT}</p>
    <div class="share social" data-content="0"><a href="#">Share</a> <a href="#">Tweet</a></div><div class="related" data-content="0"><h4>Related</h4>{_MENU}</div></div>
    <div id="disqus_thread" class="replies"><ol class="comment-list"><li><p>Well said, though I think that the bridge closed at one.</p></li></ol></div></body></html>""",
    f"""<html><body><table><tr><td class="nav">{_MENU}</td><td class="text" data-content="1"><h1>Old mills</h1><p>{_LONG}</p><table><tr><td>Year</td><td>Height</td></tr><tr><td>1954</td><td>3 m</td></tr></table><p>{_NEXT}</p></td></tr></table></body></html>""",
    f"""<html><body><div role="banner"><a href="/">Start</a></div><div role="navigation">{_MENU}</div><div role="main"><section data-content="1"><h1>How to read a gauge</h1><p>{_NEXT}</p><pre>level = 3.2</pre><p>{_LONG}</p></section></div>
    <div role="complementary"><p>Our shop has gauges in three sizes, all in stock now.</p></div><div role="contentinfo"><p>Published by the water board.</p></div></body></html>""",
    f"""<html><body><div class="alert warning">This site will be down on Sunday between two and four.</div><div class="breadcrumb"><a href="/">Home</a> &gt; <a href="/a">Water</a></div>
    <article class="story" data-content="1"><header><h1>Sandbags</h1><p>By a reporter</p></header><div class="text"><p>{_SHORT}</p><p>{_LONG}</p></div><figure><img src="a.png"><figcaption>The mill in May.</figcaption></figure><p>{_NEXT}</p></article>
    <div class="promo banner sponsored"><p>Sponsored: insure your cellar before the next flood comes.</p></div><div class="pagination"><a href="2">Next page</a></div></body></html>""",
    f"""<html><body><nav>{_MENU}</nav><article data-content="1"><h1>Short note</h1><p>{_SHORT}</p><p>On.</p></article><aside><p>{_NEXT}</p></aside>
    <section id="reader-comments"><article class="comment"><p>{_SHORT} Again and again, and nobody in the town hall seems to care.</p></article><article class="comment reply"><p>True.</p></article></section>
    <div class="login modal popup"><form><p>Log in to leave a comment or to save this page.</p><input><button>Log in</button></form></div></body></html>""",
    f"""<html><body><div class="menu">{_MENU}</div><div><div data-content="1"><h1>Plain page</h1><p>{_LONG}</p><p>{_NEXT}</p></div></div><div class="disclaimer legal"><p>No liability is taken for anything written here.</p></div><div class="subscribe"><p>Get our app and read offline.</p></div></body></html>""",
    f"""<html><body><h1 data-content="1">The gauge</h1><p data-content="1">{_LONG}</p><p data-content="1">{_SHORT}</p><p data-content="1">{_NEXT}</p><hr></body></html>""",
    f"""<html><body><p data-content="1">{_NEXT}</p></body></html>""",
    f"""<html><body><p data-content="1">{_SHORT}</p><p data-content="1">{_NEXT}</p><h2 data-content="1">Later</h2><p data-content="1">{_LONG}</p><p data-content="1">{_NEXT}</p></body></html>""",
    f"""<html><body><div class="page wrapper container"><div class="left column"><p>About us: a small team that writes about rivers.</p>{_MENU}</div><div class="main column" data-content="1"><h1>Weirs</h1><div><p>{_LONG}</p><p>{_NEXT}</p></div>
    <div class="comments-area" data-content="0"><h3>3 thoughts</h3><p>We had one like that for years, too.</p></div></div><div class="right column"><p>Sponsors of this site get a page of their own.</p></div></div></body></html>""",
    f"""<html><body><nav>{_MENU}</nav><article data-content="1"><h1>Brief</h1><p>{_SHORT}</p></article><footer>All prices include taxes, where there are any.</footer></body></html>""",
    f"""<html><body><div id="wrap"><div class="navbar">{_MENU}</div><div class="row"><div class="col" data-content="1"><h1>No names</h1><p>{_LONG}</p><p>{_NEXT}</p><p>{_SHORT}</p></div></div><form class="search"><p>Search this site for anything</p><input></form></div></body></html>""",
    f"""<p data-content="1">{_LONG}</p>""",
    f"""<p data-content="1">{_SHORT} {_SHORT}</p><p data-content="1">{_NEXT}</p>""",
    f"""<html><body><nav>{_MENU}</nav><article data-content="1"><h1>Read on</h1><p>{_LONG}</p>{_LINKED}<p>{_NEXT}</p><h2>Sources</h2>{_SOURCES}</article>
    <aside>{_MENU}</aside><footer><ul><li><a href="/imprint">Imprint</a></li><li><a href="/privacy">Privacy</a></li></ul></footer></body></html>""",
    f"""<html><body><div class="menu">{_MENU}</div><div class="content" data-content="1"><h1>What we read</h1><p>{_LONG}</p>{_SOURCES}<p>{_NEXT}</p>{_LINKED}<p>{_LONG}</p>
    <div class="related" data-content="0"><h4>Related</h4>{_MENU}</div></div><div class="footer">{_MENU}</div></body></html>""",
    f"""<html><body><div id="page"><div id="navigation">{_MENU}</div><div id="text" data-content="1"><h1>Letters</h1>{_LINKED}<p>{_SHORT}</p><p><a href="/letter">{_SHORT}</a></p><p>{_NEXT}</p><h3>Links</h3>{_SOURCES}</div></div></body></html>""",
)
